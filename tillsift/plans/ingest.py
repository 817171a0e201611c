"""Ingest deliveries from a landing folder into Bronze exactly once.

The load log makes ingestion restartable. A load first claims its deliveries under a new load id, then appends its
rows under that id, and is finally recorded as complete. A claimed but incomplete load is retried, and Bronze appends
only the data not yet stored under that id.
"""

import logging
from dataclasses import asdict, dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.files import Folder
from tillsift.sources.csv_batches import (
    get_malformed_records,
    parsed_files,
    read_lines,
    read_multiline,
    get_well_formed_rows,
)
from tillsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DELIVERIES_PER_LOAD = 10_000
MALFORMED_LINES = "quarantine/malformed_lines"

_OUTCOMES = "load_log/outcomes"
_OUTCOME_SCHEMA = "delivery string, record_count bigint, malformed_count bigint, accepted boolean, load_id string"


@dataclass(frozen=True)
class Load:
    """A group of landing folder entries appended together, with a flag for multiline CSV parsing."""

    load_id: str
    landing: str
    entries: list[str]
    multiline: bool = False


def reserve_landing(warehouse: Warehouse, landing: str, loader: str) -> None:
    """Permanently assign `landing` to one loader type. Each tracks its own progress, so two would load files twice."""
    load_log = warehouse.folder("load_log")
    path = f"{Folder(warehouse.spark, landing).path}/"
    loaders_by_path = load_log.read_note("loaders.json") or {}
    for other_path, other_loader in loaders_by_path.items():
        if other_loader != loader and (
            path.startswith(other_path) or other_path.startswith(path)
        ):
            raise ValueError(
                f"{other_path} has the {other_loader} loader; the {loader} loader would repeat its files"
            )
    if path not in loaders_by_path:
        load_log.write_note("loaders.json", loaders_by_path | {path: loader})


def _read_claimed_entries(claims: Folder) -> tuple[int, dict[str, list[str]]]:
    """Return the claim count and claimed entries by landing folder, reading only claims newer than the summary."""
    claim_count, entries_by_landing = claims.read_note("_summary.json") or (0, {})
    summarized_count = claim_count
    while claim := claims.read_note(f"load-{claim_count + 1:08d}.json"):
        entries_by_landing.setdefault(claim["landing"], []).extend(claim["entries"])
        claim_count += 1
    if claim_count > summarized_count:
        claims.write_note("_summary.json", (claim_count, entries_by_landing))
    return claim_count, entries_by_landing


def claim_loads(
    warehouse: Warehouse,
    landing: str,
    deliveries_per_load: int = DELIVERIES_PER_LOAD,
    multiline: bool = False,
) -> list[Load]:
    """Assign unclaimed deliveries to new loads and return all pending loads.

    Producers should upload under a name that starts with `_` or `.` and rename the delivery once it is complete.
    """
    source = Folder(warehouse.spark, landing)
    if not source.exists():
        raise FileNotFoundError(f"no landing folder at {source.path}")
    reserve_landing(warehouse, landing, "batch")
    claims = warehouse.folder("load_log/claims")
    claim_count, claimed_entries = _read_claimed_entries(claims)
    new_entries = sorted(
        set(source.names()).difference(claimed_entries.get(source.path, ()))
    )
    for load_number, entries in enumerate(
        batched(new_entries, deliveries_per_load), claim_count + 1
    ):
        load = Load(f"load-{load_number:08d}", source.path, list(entries), multiline)
        claims.write_note(f"{load.load_id}.json", asdict(load))
    pending_claims = sorted(
        set(claims.names()).difference(warehouse.folder("load_log/recorded").names())
    )
    return [Load(**claim) for claim in map(claims.read_note, pending_claims) if claim]


def append_load(warehouse: Warehouse, load: Load) -> None:
    """Append well-formed deliveries to Bronze. Reject the others in full and quarantine their malformed records."""
    reader = read_multiline if load.multiline else read_lines
    with parsed_files(reader(warehouse.spark, load.landing, load.entries)) as files:
        records, outcomes = files.records(), warehouse.save(
            f"{_OUTCOMES}/load_id={load.load_id}", files.outcomes()
        )
        # Safe to collect: the result is bounded by the number of entries in the claim.
        rejected = sorted(
            row.delivery for row in outcomes.filter("NOT accepted").collect()
        )
        if rejected:
            logger.warning(
                "%s rejects deliveries with malformed records: %s",
                load.load_id,
                ", ".join(rejected),
            )
            warehouse.save(
                f"{MALFORMED_LINES}/load_id={load.load_id}",
                get_malformed_records(records).hint("rebalance"),
            )
            records = records.filter(~F.col("delivery").isin(rejected))
        warehouse.bronze.append(get_well_formed_rows(records), load.load_id)


def record_load(warehouse: Warehouse, load: Load) -> None:
    """Mark `load` as complete so that it is never retried."""
    warehouse.folder("load_log/recorded").write_note(f"{load.load_id}.json", "recorded")


def load_deliveries(
    warehouse: Warehouse,
    landing: str,
    deliveries_per_load: int = DELIVERIES_PER_LOAD,
    multiline: bool = False,
) -> list[Load]:
    """Create Bronze if needed, resume interrupted loads and ingest new deliveries. Return the loads that ran.

    With `multiline`, quoted fields may contain line breaks, as they do in exported batches.
    """
    warehouse.bronze.create()
    loads = claim_loads(warehouse, landing, deliveries_per_load, multiline)
    for load in loads:
        append_load(warehouse, load)
        record_load(warehouse, load)
    return loads


def read_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the record count, malformed record count and `accepted` status of each non-empty delivery."""
    warehouse.folder(_OUTCOMES).create()
    return warehouse.load(_OUTCOMES, _OUTCOME_SCHEMA)
