"""Toxicity scoring based on the weights that a finite-state grammar assigns to a document's clauses.

The grammar in ``transducers`` is fixed. Training learns additional insult words and stems for the corpus and its
languages, an allowlist of benign words that match those stems, and the calibration from clause weight to toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import map_batches, store, iter_text_slices, with_arrow_columns
from pagetide.llm.lexicon import BUILTIN_TERMS, MAX_STEM_BYTES, STEM_WILDCARD, Lexicon
from pagetide.llm.training import sample_labelled_docs, sigmoid
from pagetide.llm.transducers import MAX_GAP, Grammar, Symbol
from pagetide.llm.words import (
    WordSpans,
    coverage_mask,
    tokenize_normalized,
    run_start_mask,
)
from pagetide.session import shuffle_partitions

MAX_TRAINING_ROWS = 20_000

_CLAUSE_DELIMITERS = b".!?;\n"
# Prior for the intercept and three feature coefficients: the untrained default and the regularisation target.
_PRIOR = (-5.0, 3.0, 1.0, 1.5)
_PRIOR_STRENGTH = 0.1
# Added to the word count when normalising weight by length, so that one word cannot dominate a short text.
_LENGTH_SMOOTHING = 50

_MIN_STEM_CHARS = 4
_MAX_TERM_BYTES = 40
_MIN_TOXIC_TEXTS = 3
_MIN_CLEAN_TEXTS = 2
_MIN_PRECISION = 0.6
_MIN_GAIN = 2.0
_MATCH_DECAY = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. The defaults give an untrained model with only the built-in terms."""

    lexicon: Lexicon = field(default_factory=partial(Lexicon, BUILTIN_TERMS))
    grammar: Grammar = field(default_factory=Grammar.compile)
    coefficients: tuple[float, ...] = _PRIOR

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: a constant 1, then log1p of the total, maximum and per-100-word clause weight."""
        words = tokenize_normalized(texts)
        text_idx, weights = self._weigh_clauses(words)
        total_weight = np.bincount(text_idx, weights, len(texts))
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, text_idx, weights)
        density = 100 * total_weight / (words.counts() + _LENGTH_SMOOTHING)
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([total_weight, max_weight, density])]
        )

    def _weigh_clauses(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and weight of each clause containing a word tagged by the lexicon."""
        symbols = self.lexicon.classify(words)
        tagged = np.flatnonzero(symbols)
        scan_idx = np.flatnonzero(
            coverage_mask(
                tagged, np.minimum(tagged + MAX_GAP + 1, len(words)), len(words)
            )
        )
        delimiters = np.flatnonzero(
            np.isin(
                words.data, np.frombuffer(_CLAUSE_DELIMITERS, np.uint8), kind="sort"
            )
        )
        clause_starts = np.flatnonzero(
            run_start_mask(np.searchsorted(delimiters, words.starts[scan_idx]))
        )
        sequence = np.insert(
            symbols[scan_idx], np.append(clause_starts, len(scan_idx))[1:], Symbol.END
        )
        return np.searchsorted(
            words.first, scan_idx[clause_starts], side="right"
        ) - 1, self.grammar.weigh(sequence)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents labelled 0 or 1 in ``labels``, sampled by ``sample_labelled_docs``.

    Texts are never collected to the driver. Returns the untrained model if there are no valid labels.
    """
    labelled_docs = sample_labelled_docs(docs, labels, label_col, max_rows)
    num_partitions = min(shuffle_partitions(docs.sparkSession), 1 + max_rows // 2000)
    sample = store(labelled_docs.repartition(num_partitions), "toxicity-sample")
    doc_freqs = store(_compute_doc_frequencies(sample), "toxicity-words")
    insults = _select_insults(sample, _find_candidate_terms(doc_freqs))
    learned = dict.fromkeys(
        _find_benign_forms(doc_freqs, insults), Symbol.WORD
    ) | dict.fromkeys(insults, Symbol.INSULT)
    model = ToxicityModel(Lexicon(learned | BUILTIN_TERMS))

    features_df = with_arrow_columns(
        sample, lambda texts: [list(model.features(texts))], "features ARRAY<DOUBLE>"
    )
    rows = sorted(
        (*features, label)
        for features, label in features_df.select("features", "label").collect()
    )
    training_data = np.array(rows, float).reshape(-1, len(_PRIOR) + 1)
    return replace(
        model, coefficients=_calibrate(training_data[:, :-1], training_data[:, -1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``clause_weight``, the sum of its clause weights.

    Clauses end at a full stop, exclamation mark, question mark, semicolon or line feed. Both outputs depend only on
    the row's full text. A null or empty text has weight 0 and the same low baseline score as any non-abusive text.
    Every row is scored, including duplicates. Other columns are preserved unless their names collide with an output.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features = model.features(texts)
        return sigmoid((features * model.coefficients).sum(axis=1)), np.expm1(
            features[:, 1]
        ).round(6)

    return with_arrow_columns(docs, score_batch, "score DOUBLE, clause_weight DOUBLE")


def _compute_doc_frequencies(sample: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``word`` in toxic texts (``toxic``) and overall (``texts``)."""
    partial_counts = map_batches(
        sample, _count_partial_doc_frequencies, "word STRING, toxic LONG, texts LONG"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )


def _stems() -> Column:
    """Build an array of the wildcard stem terms that would match ``word``."""
    prefixes = [
        F.left("word", F.lit(length))
        for length in range(_MIN_STEM_CHARS, MAX_STEM_BYTES + 1)
    ]
    max_bytes = F.least(F.octet_length("word") - 1, F.lit(MAX_STEM_BYTES))
    stems = (
        F.when(
            F.octet_length(prefix) <= max_bytes, F.concat(prefix, F.lit(STEM_WILDCARD))
        )
        for prefix in prefixes
    )
    return F.array_compact(F.array(*stems))


def _find_candidate_terms(doc_freqs: DataFrame) -> list[str]:
    """Return the words and stems that meet the toxic support and precision thresholds, most specific first."""
    terms = doc_freqs.withColumn(
        "term", F.explode(F.array_prepend(_stems(), F.col("word")))
    )
    counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    candidates = counts.where(
        (F.col("toxic") >= _MIN_TOXIC_TEXTS)
        & (F.col("toxic") >= _MIN_PRECISION * F.col("texts"))
    )
    toxic_counts = dict(candidates.select("term", "toxic").collect())
    return sorted(
        toxic_counts,
        key=lambda term: (
            term.endswith(STEM_WILDCARD),
            -len(term),
            -toxic_counts[term],
            term,
        ),
    )


def _count_partial_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield the toxic and overall document frequency of each word, per slice."""
    for batch in iter_text_slices(batches):
        words = tokenize_normalized(batch["text"])
        words = words.where(words.lengths <= _MAX_TERM_BYTES)
        encoded = words.strings().dictionary_encode()
        pairs = np.sort(words.owners() << 32 | encoded.indices.to_numpy())
        text_idx, word_ids = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        yield encoded.dictionary, np.bincount(
            word_ids, batch["label"].to_numpy()[text_idx]
        ), np.bincount(word_ids)


def _select_insults(sample: DataFrame, candidates: list[str]) -> list[str]:
    """Greedily select the terms with the highest marginal gain in coverage of toxic texts.

    Each distinct word form in a text counts as a match, so a stem with many forms can be learned from a few texts.
    A toxic text's weight decays with every match, which excludes words that merely co-occur in the same few texts.
    A match in a clean text always incurs the full penalty, which excludes stems that are too short.
    """
    count_forms = partial(
        _count_forms, Lexicon(dict.fromkeys(candidates, Symbol.INSULT))
    )
    hits = (
        with_arrow_columns(
            sample, count_forms, "terms ARRAY<INT>, forms ARRAY<TINYINT>"
        )
        .drop("text")
        .toArrow()
    )
    is_toxic = hits["label"].to_numpy() == 1
    text_idx = pc.list_parent_indices(hits["terms"].combine_chunks()).to_numpy()
    term_ids, n_forms = (
        pc.list_flatten(hits[name]).to_numpy() for name in ("terms", "forms")
    )
    has_support = (
        np.bincount(term_ids, is_toxic[text_idx])[term_ids] >= _MIN_TOXIC_TEXTS
    )
    text_idx = text_idx[has_support]
    term_ids = term_ids[has_support]
    n_forms = n_forms[has_support]

    penalty = max(1.0, is_toxic.sum() / max((~is_toxic).sum(), 1))
    prefixes = np.array([term.removesuffix(STEM_WILDCARD) for term in candidates])
    text_weights = np.ones(len(is_toxic))
    selected = []
    while len(term_ids) and not is_toxic.all():
        rewards = (
            text_weights[text_idx] * (1 - _MATCH_DECAY**n_forms) / (1 - _MATCH_DECAY)
        )
        gains = np.bincount(
            term_ids, np.where(is_toxic[text_idx], rewards, -penalty * n_forms)
        )
        if gains.max() < _MIN_GAIN:
            break
        best = gains.argmax()
        selected.append(candidates[best])
        matches = np.bincount(
            text_idx[term_ids == best], n_forms[term_ids == best], len(is_toxic)
        ).astype(n_forms.dtype)
        text_weights *= _MATCH_DECAY**matches
        # Avoid double counting: in these texts, a prefix or extension of the term would match the same words again.
        overlaps = np.strings.startswith(
            prefixes, prefixes[best]
        ) | np.strings.startswith(prefixes[best], prefixes)
        n_forms = n_forms - overlaps[term_ids] * matches[text_idx]
        text_idx = text_idx[n_forms > 0]
        term_ids = term_ids[n_forms > 0]
        n_forms = n_forms[n_forms > 0]
    return selected


def _count_forms(lexicon: Lexicon, texts: pa.Array) -> list[pa.Array]:
    """Return the matching term ids for each text and the number of distinct word forms each term matches."""
    words = tokenize_normalized(texts)
    word_idx, term_ids = map(np.concatenate, zip(*lexicon.matches(words)))
    matches = np.column_stack(
        [
            words.owners()[word_idx] << 32 | term_ids,
            words.hashes()[word_idx].view(np.int64),
        ]
    )
    pairs, n_forms = np.unique(np.unique(matches, axis=0)[:, 0], return_counts=True)
    text_idx, term_ids = np.divmod(pairs, 1 << 32)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (term_ids, np.minimum(n_forms, np.iinfo(np.int8).max))
    ]


def _find_benign_forms(doc_freqs: DataFrame, insults: list[str]) -> list[str]:
    """Return the words that match a stem in ``insults`` but occur mostly in clean texts."""
    clean_count = F.col("texts") - F.col("toxic")
    candidates = doc_freqs.where(
        (clean_count >= _MIN_CLEAN_TEXTS) & (clean_count > F.col("toxic"))
    )
    covered_by_stem = candidates.where(
        F.exists(_stems(), lambda stem: stem.isin(insults))
    )
    return sorted(row.word for row in covered_by_stem.select("word").collect())


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularised towards ``_PRIOR``.

    Feature coefficients are non-negative, so a higher clause weight never lowers the score.
    """
    coefficients = np.array(_PRIOR)
    lower_bounds = np.array([-np.inf, 0.0, 0.0, 0.0])
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(_PRIOR))
        free = (coefficients > lower_bounds) | (gradient > 0)
        step = np.linalg.solve(hessian[np.ix_(free, free)], gradient[free])
        coefficients[free] = np.maximum(
            coefficients[free] + step / max(1.0, np.abs(step).max()), lower_bounds[free]
        )
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())
