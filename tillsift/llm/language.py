"""Language identification: the language whose character model needs the fewest bits per character wins.

A text is rejected if even the winner needs far more bits than is usual for it. What is usual, and how far is too
far, is calibrated on labelled texts that the models have not seen.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint, materialize_to_parquet
from tillsift.common.skew import skew_aware_join
from tillsift.functions.draws import uniform
from tillsift.llm.batches import prepare_python_tasks
from tillsift.llm.kneser_ney import CharacterModel, estimate_models, iter_ngram_blocks
from tillsift.llm.rows import decodable_text

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_char double, excess_bits double, rejected boolean"

# The mean over a short text varies more. At this many characters its variance is taken to be twice a long text's.
_SHORT_TEXT_LENGTH = 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model and the `usual_bits` per character of each language, and the `tolerance` for an excess over them."""

    models: Mapping[str, CharacterModel]
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    tolerance: float = float("inf")

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add a verdict on the whole `text`, and on nothing else, to every row.

        `lang_pred` is the best language, the first by name on a tie, and `score` its share of the likelihoods per
        character. `bits_per_char` is its cross-entropy, and `excess_bits` how far that is above the usual, scaled down
        for a short text. `rejected` says that the excess is beyond the tolerance; the best language is still given.
        A text that is null or has no letter is `und`, with a score of 0, and rejected. If no language was learned,
        all other texts are `und` too, but not rejected.
        """
        prepare_python_tasks(docs.sparkSession)
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def judge(texts: pa.Array) -> pa.Array:
            return shared.value._verdicts(texts)

        names = judge.returnType.names
        # A function that is not known to be deterministic is not run a second time for a filter on its result.
        judged = docs.drop(*names).withColumn(
            names[0], judge.asNondeterministic()(decodable_text())
        )
        return judged.withColumns({name: F.col(names[0])[name] for name in names})

    def _cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Bits per character, with a row per text and a column per language."""
        bits = np.zeros((len(texts), max(1, len(self.models))))
        lengths = np.zeros(len(texts))
        for grams, bounds, owners in iter_ngram_blocks(texts):
            encoded = pa.array(grams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            places = encoded.indices.to_numpy().astype(np.intp)
            for column, model in enumerate(self.models.values()):
                np.add.at(
                    bits[:, column],
                    owners,
                    np.add.reduceat(model.bits(distinct)[places], bounds[:-1]),
                )
            np.add.at(lengths, owners, np.diff(bounds))
        return bits / np.maximum(lengths, 1)[:, None]

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        languages = list(self.models) or [UNDETERMINED]
        entropies = self._cross_entropies(texts)
        best = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        usual = np.array(
            [self.usual_bits.get(language, np.nan) for language in languages]
        )[best]
        excess = (bits - usual) / np.sqrt(
            1 + _SHORT_TEXT_LENGTH / np.maximum(pc.utf8_length(texts).to_numpy(), 1)
        )
        no_letter = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        unknown = no_letter | (not self.models)
        columns = {
            "lang_pred": pc.if_else(
                unknown, UNDETERMINED, pa.array(languages).take(best)
            ),
            "score": pa.array(
                np.where(unknown, 0, 1 / np.exp2(bits[:, None] - entropies).sum(axis=1))
            ),
            "bits_per_char": pa.array(bits, mask=unknown),
            "excess_bits": pa.array(excess, mask=unknown | np.isnan(excess)),
            "rejected": pa.array(no_letter | (excess > self.tolerance)),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (
            pa.table(batch).group_by(["lang", "calibrates"]).aggregate([]).to_pylist()
        ):
            own = pc.and_(
                *(pc.equal(batch[name], value) for name, value in label.items())
            )
            counted = [
                np.unique(grams, return_counts=True)
                for grams, _, _ in iter_ngram_blocks(batch["text"].filter(own))
            ]
            grams, counts = map(np.concatenate, zip(*counted))
            distinct, places = np.unique(grams, return_inverse=True)
            yield pa.record_batch(
                {name: pa.repeat(value, len(distinct)) for name, value in label.items()}
                | {
                    "gram": distinct.view(np.int64),
                    "count": np.bincount(places, counts).astype(np.int64),
                }
            )


def train_language_identifier(
    docs: DataFrame,
    max_grams: int = 2_000_000,
    calibration_share: float = 0.1,
    false_rejection_rate: float = 0.01,
    least_tolerance: float = 0.5,
) -> LanguageIdentifier:
    """Learn from every whole `text` that has a letter and a `lang`; a repeated row counts again.

    `max_grams` bounds the size of all models together, at no more than 32 bytes each. For calibration, models are
    estimated without a share of the texts, which are then judged: the tolerance is the excess that only
    `false_rejection_rate` of them pass, but at least `least_tolerance` bits. A language without such texts rejects
    nothing. The final models use all texts.
    """
    prepare_python_tasks(docs.sparkSession)
    labelled = (
        docs.select(F.col("lang").cast("string"), decodable_text().alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("calibrates", uniform("text", 0, "calibration") < calibration_share)
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, calibrates boolean, gram long, count long"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("lang", "calibrates", "gram").agg(
            F.sum("count").alias("count")
        )
    )

    trial = LanguageIdentifier(
        estimate_models(counts.filter("NOT calibrates"), max_grams)
    )
    judged = trial.identify(labelled.filter("calibrates")).filter(
        "lang_pred = lang AND bits_per_char IS NOT NULL"
    )
    judged = checkpoint(
        judged.selectExpr("lang", "bits_per_char", "length(text) AS length")
    )
    # Rounding bounds the distinct values that an exact percentile has to remember.
    usual = checkpoint(
        judged.groupBy("lang").agg(F.expr("median(round(bits_per_char, 2)) AS usual"))
    )
    excess = F.expr(
        f"round((bits_per_char - usual) / sqrt(1 + {_SHORT_TEXT_LENGTH} / length), 2)"
    )
    tolerance = (
        skew_aware_join(judged, usual, ["lang"])
        .agg(F.percentile(excess, 1 - false_rejection_rate))
        .first()[0]
    )
    return LanguageIdentifier(
        estimate_models(counts, max_grams),
        dict(usual.collect()),
        max(tolerance or 0.0, least_tolerance),
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """The rows, unchanged, whose text `identifier` does not reject."""
    judged = identifier.identify(docs.select(F.struct("*").alias("row"), "text"))
    return judged.filter("NOT rejected").select("row.*")
