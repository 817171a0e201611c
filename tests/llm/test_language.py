from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    documents,
    create_df,
    generate_text,
)
from tillsift.llm import kneser_ney
from tillsift.llm.kneser_ney import ALPHABET_SIZE, estimate_models, iter_ngram_blocks
from tillsift.llm.language import drop_rejected, train_language_identifier
from tillsift.llm.queries import document_languages

# Two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ten ur sha".split(), "bb": "ré ou an ç ten eau".split()}


def extract_ngrams(text):
    return np.concatenate(
        [ngrams for ngrams, _, _ in iter_ngram_blocks(pa.array([text]))]
    )


def reference_kneser_ney_bits(training_text, text):
    padded = "   " + training_text
    counts_by_order = [Counter(padded[i : i + 4] for i in range(len(training_text)))]
    while len(counts_by_order) < 4:
        counts_by_order.append(Counter(ngram[1:] for ngram in counts_by_order[-1]))
    for i in range(len(text)):
        probability = 1 / ALPHABET_SIZE
        for order, counts in enumerate(reversed(counts_by_order), 1):
            ngram = ("   " + text)[i + 4 - order : i + 4]
            n1, n2 = (
                max(1, list(counts.values()).count(frequency)) for frequency in (1, 2)
            )
            discount = n1 / (n1 + 2 * n2)
            if context_counts := [
                count for other, count in counts.items() if other[:-1] == ngram[:-1]
            ]:
                probability = (
                    max(counts[ngram] - discount, 0)
                    + discount * len(context_counts) * probability
                ) / sum(context_counts)
        yield -log2(probability)


def test_models_match_reference_and_stay_normalized_after_pruning(spark):
    training_text = generate_text(1, 300) + " ｚ語"
    text = "kalo ten zzz ｚ語 mi"
    counts_df = create_df(
        spark,
        "lang string, gram long, count long",
        [("aa", g, 1) for g in extract_ngrams(training_text).view("i8")],
    )
    full, pruned = (
        estimate_models(counts_df, max_ngrams)["aa"] for max_ngrams in (10**6, 100)
    )
    assert full.bits(extract_ngrams(text)) == pytest.approx(
        list(reference_kneser_ney_bits(training_text, text))
    )
    assert len(pruned.by_gram.hashes) <= 100
    continuations = extract_ngrams("ten\0")[-1] + (
        np.arange(ALPHABET_SIZE, dtype=np.uint64) << np.uint64(48)
    )
    assert [
        np.exp2(-model.bits(continuations)).sum() for model in (full, pruned)
    ] == pytest.approx([1, 1])


def test_ngrams_are_independent_of_block_size(monkeypatch):
    text = generate_text(2, 50) + "😀"
    expected = extract_ngrams(text)
    monkeypatch.setattr(kneser_ney, "_GRAMS_PER_BLOCK", 7)
    assert extract_ngrams(text).tolist() == expected.tolist()


def test_identifies_known_languages_and_rejects_other_text(spark):
    training_rows = [
        (n, generate_text((lang, n), 60, syllables), lang)
        for n in range(100)
        for lang, syllables in SYLLABLES.items()
    ]
    training_rows += [
        (None, None, "aa"),
        (1, "", "cc"),
        (2, "ignored", None),
        training_rows[0],
    ]
    identifier = train_language_identifier(
        add_conflicting_columns(documents(spark, training_rows))
    )
    cases = {
        generate_text("new", 40, SYLLABLES["aa"]).upper(): ("aa", False),
        generate_text("head", 2000, SYLLABLES["aa"])
        + generate_text("tail", 400_000, SYLLABLES["bb"]): ("bb", False),
        "kalo ten #$%& *!|x qwz @@ kalo": ("aa", True),
        "12 345 !?": ("und", True),
        "": ("und", True),
        None: ("und", True),
    }
    docs = add_conflicting_columns(
        documents(
            spark, [(None, text, "bb") for text in [*cases, "совсем другой язык"]]
        )
    )
    predictions = {row.text: row for row in identifier.identify(docs).collect()}
    assert {
        text: (predictions[text].lang_pred, predictions[text].rejected)
        for text in cases
    } == cases
    assert predictions["совсем другой язык"].rejected
    assert all(
        0.5 <= row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)
        for row in predictions.values()
    )
    assert drop_rejected(docs, identifier).collect() == docs.collect()[:2]


def test_untrained_identifier_rejects_only_text_without_letters(spark):
    identifier = train_language_identifier(documents(spark, []))
    predictions = identifier.identify(
        documents(spark, [(1, "words"), (2, "42")])
    ).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert identifier.identify(documents(spark, [])).isEmpty()


def test_held_out_accuracy_and_rejection_rate(spark, sample_data):
    ground_truth_df = spark.read.parquet(str(sample_data / "sf0.01/documents.parquet"))
    held_out_df = (
        document_languages(spark, str(sample_data / "sf0.01"))
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.97 and rejection_rate < 0.04
