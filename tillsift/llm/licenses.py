"""Detect verbatim and reworded license notices in documents, using only built-in Spark functions.

Texts are split into lowercase three-word shingles. MinHash LSH band keys of sliding windows of shingles are joined
against an index of the notices to generate candidate start positions. Each candidate is then verified with an exact
containment check: enough of the notice's shingles must appear in the surrounding text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import skew_aware_join, bitmap_filtered_join
from tillsift.llm.license_notices import LICENSE_NOTICES, LicenseNotice
from tillsift.llm.rows import text_or_empty


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: `rows` MinHash values per band, over windows of up to `window` shingles that overlap by half.

    The number of bands is chosen so that a passage with `containment_pct` percent of a notice's shingles in their
    original positions is missed with probability at most `miss_rate`. A verbatim notice is always a candidate.
    """

    containment_pct: int = 80
    window: int = 4
    rows: int = 2
    miss_rate: float = 0.001

    def __post_init__(self) -> None:
        if (
            not 1 <= self.containment_pct <= 100
            or min(self.window, self.rows) < 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "containment_pct must be from 1 to 100, window and rows positive, miss_rate a chance"
            )

    @staticmethod
    def stride(width: int) -> int:
        return max(1, width // 2)

    def settings(self, num_shingles: int) -> tuple[int, int]:
        """Return the window width and number of bands for a notice with `num_shingles` shingles.

        At any alignment, a passage contains a minimum number of disjoint windows. At least one has no more than the
        average number of altered shingles, which gives a lower bound on its Jaccard similarity to the notice's window.
        """
        max_altered = num_shingles * (100 - self.containment_pct) // 100
        width = self.window
        while (
            num_windows := (num_shingles - self.stride(width) + 1) // width
        ) < 1 or max_altered // num_windows >= width:
            width //= 2
        similarity = (width - max_altered // num_windows) / (
            width + max_altered // num_windows
        )
        return width, (
            1
            if similarity == 1
            else math.ceil(math.log(self.miss_rate, 1 - similarity**self.rows))
        )


def _shingle_texts(df: DataFrame) -> DataFrame:
    """Replace `text` with an ordered array of its `shingles`. Words are runs of letters and digits."""
    shingles = "transform(sequence(2, size(words) - 1), i -> xxhash64(words[i - 2], words[i - 1], words[i]))"
    return (
        df.withColumn(
            "words",
            F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z\p{L}\p{N}]+"), 0),
        )
        .withColumn("shingles", F.expr(f"if(size(words) < 3, array(), {shingles})"))
        .drop("text", "words")
    )


def _with_band_key(windows: DataFrame, banding: LshBanding) -> DataFrame:
    """Add the LSH `key` for each row's `band`, computed over `width` `shingles` starting at `position`."""
    members = {
        f"member_{i}": F.expr(f"shingles[position + least({i}, width - 1)]")
        for i in range(banding.window)
    }

    def compute_minhash(row: int) -> Column:
        hashes = [
            F.expr(f"xxhash64({member} ^ (band * {banding.rows} + {row}))")
            for member in members
        ]
        return F.least(*hashes) if len(hashes) > 1 else hashes[0]

    full_windows = windows.filter("position + width <= size(shingles)").withColumns(
        members
    )
    return full_windows.withColumn(
        "key", F.xxhash64("width", *map(compute_minhash, range(banding.rows)))
    )


def _build_probes(bands: Mapping[int, int], banding: LshBanding) -> Column:
    """Generate the `width` and `band` of each probe at `position`. Windows start at multiples of their stride."""
    period = math.lcm(*map(banding.stride, bands))
    probes_by_position = [
        [
            f"({width}, {band})"
            for width in bands
            if pos % banding.stride(width) == 0
            for band in range(bands[width])
        ]
        for pos in range(period)
    ]
    table = ", ".join(
        f"CAST(array({', '.join(probes)}) AS array<struct<width: int, band: int>>)"
        for probes in probes_by_position
    )
    return F.expr(f"inline(array({table})[position % {period}])")


def _find_candidate_notices(
    texts: DataFrame, notices_df: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return the candidate matches per `doc_id` as `proposals`, each with a `notice` index and `start` word offset."""
    lengths = [
        row[0]
        for row in notices_df.orderBy("notice").selectExpr("size(shingles)").collect()
    ]
    if not all(lengths):
        raise ValueError("a notice needs at least three words")
    settings = [banding.settings(length) for length in lengths]
    widths, band_counts = (
        F.lit(list(values))[F.col("notice")] for values in zip(*settings)
    )
    # A non-outer explode would make Spark infer a filter on the shingles that re-tokenizes the text for each shingle.
    explode_exprs = ("*", "posexplode_outer(shingles) AS (position, shingle)")
    notice_windows = notices_df.selectExpr(*explode_exprs).select(
        "*",
        widths.alias("width"),
        F.explode(F.sequence(F.lit(0), band_counts - 1)).alias("band"),
    )
    index = _with_band_key(notice_windows, banding).selectExpr(
        "key", "notice", "position AS within"
    )
    doc_windows = (
        _shingle_texts(texts)
        .selectExpr(*explode_exprs)
        .select("*", _build_probes(dict(sorted(settings)), banding))
    )
    return (
        skew_aware_join(
            _with_band_key(doc_windows, banding).select("doc_id", "position", "key"),
            index,
            ["key"],
        )
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_set(struct(notice, position - within AS start)) AS proposals"
            )
        )
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return the best match per `doc_id` and `license`, with its `notice` index, `first_word` and `containment`.

    Overlapping matches for different licenses are resolved by highest containment, then longest notice. Documents
    without a match, including null and empty ones, produce no rows. Rows sharing an id, even a null id, are treated as
    one document. Windows are never shuffled; a text is shuffled only if the candidate set is large and may include it.
    """
    entries = F.array(
        *(
            F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
            for name, text in notices
        )
    )
    notices_df = (
        docs.sparkSession.range(1)
        .select(F.posexplode(entries).alias("notice", "entry"))
        .select("notice", "entry.*")
    )
    notices_df = checkpoint(_shingle_texts(notices_df))
    texts = docs.select("doc_id", text_or_empty().alias("text"))

    candidates = _shingle_texts(
        bitmap_filtered_join(
            texts, _find_candidate_notices(texts, notices_df, banding), ["doc_id"]
        )
    )
    targets = notices_df.selectExpr(
        "notice",
        "license",
        "size(shingles) AS length",
        "array_distinct(shingles) AS wanted",
    )
    # Inserted words shift the rest of a passage, so extend the search by half the notice length on each side.
    best_matches = (
        skew_aware_join(
            candidates.selectExpr("doc_id", "shingles", "inline(proposals)"),
            targets,
            ["notice"],
        )
        .withColumn("start", F.expr("greatest(start - int(length / 2), 0)"))
        .withColumn("around", F.expr("slice(shingles, start + 1, 2 * length)"))
        .withColumn("found", F.array_intersect("around", "wanted"))
        .filter(f"100 * size(found) >= {banding.containment_pct} * size(wanted)")
        .withColumn("start", F.expr("start + array_position(around, found[0]) - 1"))
        .groupBy("doc_id", "license")
        .agg(
            F.expr(
                "max(struct(size(found) / size(wanted) AS containment, length, -start AS lead, notice)) AS best"
            )
        )
    )
    is_superseded = """exists(matches, other -> struct(other.containment, other.length) > struct(own.containment, own.length)
        AND own.lead - other.lead < own.length AND other.lead - own.lead < other.length)"""
    return (
        best_matches.groupBy("doc_id")
        .agg(F.collect_list(F.struct("license", "best.*")).alias("matches"))
        .selectExpr("doc_id", f"inline(filter(matches, own -> NOT {is_superseded}))")
        .selectExpr(
            "doc_id",
            "license",
            "notice",
            "greatest(-lead, 0) AS first_word",
            "containment",
        )
    )
