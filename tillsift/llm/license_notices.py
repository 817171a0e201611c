"""Default license notices to scan for."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """The text of a notice and the `license` it declares, named by its SPDX identifier where one exists."""

    license: str
    text: str


def _gnu_header(name: str, version: str) -> str:
    return (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by"
        f" the Free Software Foundation, either version {version} of the License, or (at your option) any later"
        " version."
    )


# One-line declarations, and the opening words of the standard headers and grants of common public licenses.
LICENSE_NOTICES = (
    LicenseNotice("All-Rights-Reserved", "All rights reserved."),
    LicenseNotice("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseNotice(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at",
    ),
    LicenseNotice(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer.",
    ),
    LicenseNotice("CC-BY-4.0", "Licensed under CC BY 4.0."),
    LicenseNotice(
        "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    LicenseNotice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    LicenseNotice(
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    LicenseNotice("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    LicenseNotice(
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    LicenseNotice(
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.",
    ),
    LicenseNotice("GPL-2.0", _gnu_header("General Public License", "2")),
    LicenseNotice(
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    LicenseNotice("GPL-3.0", _gnu_header("General Public License", "3")),
    LicenseNotice("AGPL-3.0", _gnu_header("Affero General Public License", "3")),
    LicenseNotice("LGPL-2.1", _gnu_header("Lesser General Public License", "2.1")),
    LicenseNotice("LGPL-3.0", _gnu_header("Lesser General Public License", "3")),
    LicenseNotice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseNotice("MIT", "Licensed under the MIT License."),
    LicenseNotice("MIT", "Released under the MIT License."),
    LicenseNotice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
    ),
    LicenseNotice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
    ),
    LicenseNotice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
