"""Test the toxicity grammar on single clauses and the trained model on held-out labels. Abusive examples are synthetic."""

from __future__ import annotations

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm import transducers
from pagetide.llm.lexicon import Lexicon
from pagetide.llm.queries import SCHEMAS, read_table, toxicity_scores
from pagetide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from pagetide.llm.transducers import Symbol
from pagetide.llm.words import tokenize_normalized
from tests.builders import to_dataframe
from tests.compare import collect_rows, sorted_rows
from tests.llm.corpus import create_documents_df, generate_text

# Maps each text to (expected clause weight, whether the untrained model classifies it as toxic).
CLAUSE_CASES = {
    "That idiot left early.": (1.0, False),
    "You are an IDIOT!": (3.0, True),
    "You are not an idiot.": (0.3, False),
    "You aren't stupid.": (0.3, False),
    "She said you are an idiot.": (0.75, False),
    "She said so. You are an idiot.": (3.0, True),
    "Thank you; idiots are everywhere": (1.0, False),
    "I will hurt you.": (4.0, True),
    "I will never hurt you.": (0.4, False),
    "He wrote: I will hurt you.": (1.0, False),
    "We will kill the old process.": (0.0, False),
    "It will burn.\nYou know that.": (0.0, False),
}
WORD_BY_SYMBOL = dict(zip(Symbol, "tree idiot kill will you never said .".split()))


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    docs = create_documents_df(spark, enumerate(CLAUSE_CASES))
    scored = collect_rows(
        score_toxicity(docs, ToxicityModel()), "text", "clause_weight", "score"
    )
    assert {
        text: (weight, score >= 0.5) for text, weight, score in scored
    } == CLAUSE_CASES


def test_composed_table_matches_sequential_transducers():
    rng = random.Random(3)
    frequencies = [12, 3, 2, 2, 3, 1, 0.5, 0.7]
    expected = []
    sequences = [
        rng.choices(list(WORD_BY_SYMBOL), frequencies, k=rng.randrange(40))
        for _ in range(800)
    ]
    for symbols in sequences:
        weights = np.ones(len(symbols))
        for name in ("insults", "threats", "targets", "negations", "reported_speech"):
            state, rewritten = None, []
            for i, symbol in enumerate(symbols):
                state, output, weight = getattr(transducers, name)(state, symbol)
                rewritten.append(output)
                weights[i] *= weight
            symbols = rewritten
        expected.append(weights[np.isin(symbols, [Symbol.ABUSE, Symbol.THREAT])].sum())
    texts = pa.array(
        [" ".join(map(WORD_BY_SYMBOL.get, symbols)) for symbols in sequences]
    )
    assert np.expm1(ToxicityModel().features(texts)[:, 1]) == pytest.approx(expected)


def test_exact_matches_take_precedence_over_stems():
    lexicon = Lexicon(
        {"ab*": Symbol.REPORT, "abcé*": Symbol.INSULT, "abcédefghijk": Symbol.TARGET}
    )
    symbols = lexicon.classify(
        tokenize_normalized(pa.array(["ab abc abcé ABCÉS abcédefghijk abcédefghijkl"]))
    )
    assert list(symbols) == [
        Symbol.WORD,
        Symbol.REPORT,
        Symbol.REPORT,
        Symbol.INSULT,
        Symbol.TARGET,
        Symbol.INSULT,
    ]


def test_learns_insults_but_not_benign_words_from_duplicated_text(spark):
    rng = random.Random(4)
    insults = ["grolp", "snarvik", "zzyx"]
    texts = [
        f"{generate_text(rng, 80)} {' '.join(rng.choices(insults, k=3))}"
        for _ in range(40)
    ]
    texts += ["bystander grolp zzyx"] * 60 + [
        generate_text(rng, 80) for _ in range(200)
    ]
    labels = to_dataframe(
        spark,
        [(doc_id, 1, int(doc_id < 100)) for doc_id in range(300)],
        SCHEMAS["labels"],
    )
    model = train_toxicity_model(create_documents_df(spark, enumerate(texts)), labels)

    unseen = ["grolp snarvik zzyx", "not grolp", "bystander " * 9, None]
    unseen.append(generate_text(rng, 50_000) + " You grolp zzyx." * 900)
    scored = sorted_rows(
        score_toxicity(create_documents_df(spark, enumerate(unseen)), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.5 for _, score in scored] == [True, False, False, False, True]


def test_learns_stem_from_few_texts_without_flagging_benign_word(spark):
    rng = random.Random(5)
    forms = [f"grolp{first}{second}" for first in "aeiou" for second in "klmn"]
    texts = [
        f"{generate_text(rng, 60)} {'. '.join(forms[start::4])}" for start in range(4)
    ]
    texts += [f"{generate_text(rng, 60)} grolpberry" for _ in range(5)] + [
        generate_text(rng, 60) for _ in range(60)
    ]
    labels = to_dataframe(
        spark,
        [(doc_id, 1, int(doc_id < 4)) for doc_id in range(len(texts))],
        SCHEMAS["labels"],
    )
    model = train_toxicity_model(create_documents_df(spark, enumerate(texts)), labels)

    unseen = create_documents_df(
        spark, enumerate(["grolpy. grolpish. grolped.", "grolpberry. " * 9])
    )
    assert [
        score >= 0.5
        for _, score in sorted_rows(score_toxicity(unseen, model), "doc_id", "score")
    ] == [True, False]
    assert min(model.coefficients[1:]) >= 0


@pytest.mark.parametrize(("copies", "length"), [(300, 600), (12, 7000)])
def test_learns_other_insults_despite_near_duplicates_of_long_toxic_text(
    spark, copies, length
):
    rng = random.Random(6)
    words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(length)]
    texts = [
        " ".join(words[:drop_index] + words[drop_index + 1 :]) + ". You idiot."
        for drop_index in range(copies)
    ]
    texts += [
        f"{generate_text(rng, 60)} You grolp. You snarvik. You zzyx." for _ in range(10)
    ]
    n_toxic = len(texts)
    texts += [generate_text(rng, 60) for _ in range(400)]
    labels = to_dataframe(
        spark,
        [(doc_id, 1, int(doc_id < n_toxic)) for doc_id in range(len(texts))],
        SCHEMAS["labels"],
    )
    model = train_toxicity_model(create_documents_df(spark, enumerate(texts)), labels)

    unseen = create_documents_df(
        spark, enumerate(["You zzyx. You grolp. You snarvik.", generate_text(rng, 60)])
    )
    scored = sorted_rows(
        score_toxicity(unseen, model), "doc_id", "clause_weight", "score"
    )
    assert [(weight, score >= 0.5) for _, weight, score in scored] == [
        (9.0, True),
        (0.0, False),
    ]


def test_stem_matching_excludes_all_benign_forms(spark):
    benign_words = [
        "grolp" + "".join(letters)
        for letters in product(ascii_lowercase[:13], repeat=3)
    ]
    # Each insult ends in a unique character, so only the shortest stem matches multiple insults.
    texts = [
        " ".join(f"grolp{chr(0x4E00 + start + offset)}" for offset in range(8))
        for start in range(1000)
    ]
    texts += [
        " ".join(benign_words),
        " ".join(reversed(benign_words)),
        *(f"page {index}" for index in range(1000)),
    ]
    labels = to_dataframe(
        spark,
        [(doc_id, 1, int(doc_id < 1000)) for doc_id in range(len(texts))],
        SCHEMAS["labels"],
    )
    lexicon = train_toxicity_model(
        create_documents_df(spark, enumerate(texts)), labels
    ).lexicon

    insult_symbol, *benign_symbols = lexicon.classify(
        tokenize_normalized(pa.array(["grolpish", *benign_words]))
    )
    assert insult_symbol == Symbol.INSULT and benign_symbols.count(Symbol.WORD) == len(
        benign_words
    )


def test_predicts_held_out_labels(spark, data_root):
    export_dir = str(data_root / "sf0.1")
    scored = (
        toxicity_scores(spark, export_dir)
        .where("held_out")
        .join(read_table(spark, export_dir, "labels"), "doc_id")
    )
    # Some low-quality documents are labelled toxic even though text corruption removed every abusive word.
    pairs = collect_rows(scored.where("quality = 1 OR toxic = 0"), "toxic", "predicted")
    assert pairs.count((1, 1)) > 15 * pairs.count((1, 0)) and pairs.count(
        (0, 0)
    ) > 100 * pairs.count((0, 1))
