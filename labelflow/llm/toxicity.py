"""Toxicity scoring based on clause matches from a weighted finite-state grammar.

A lexicon maps words to the symbols of :mod:`labelflow.llm.abuse_grammar`, whose automaton scores
each clause. Training on labels learns two things: insults missing from the built-in lexicon (words
or stems in any language), and a logistic curve that calibrates clause scores to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, xxhash64

from labelflow.cluster import files
from labelflow.cluster.sizing import stage
from labelflow.llm import abuse_grammar as grammar
from labelflow.llm import corpus, ragged, tasks
from labelflow.llm.words import Words

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
STEM_WILDCARD = "*"

_STEM_LENGTHS = range(3, 11)
_MAX_CANDIDATES = 100_000
_SHORTLIST_SIZE = 2000
_MAX_LEARNED_TERMS = 500
_MIN_PRECISION = 0.75
_MIN_HITS_TO_COVER = 2
_PUNCTUATION_SYMBOLS = {
    **dict.fromkeys(b".!?;\n", grammar.CLAUSE_END),
    ord(","): grammar.PAUSE,
}
_PUNCTUATION_TABLE = bytes(
    {**_PUNCTUATION_SYMBOLS, ord('"'): grammar.OPEN_QUOTE}.get(byte, 0)
    for byte in range(256)
)

# Intercept and coefficients for a document's total score, score per 100 words and max clause score.
# Under this prior, one targeted insult or three untargeted ones are toxic. Training adjusts it.
_PRIOR_CURVE = (-4.0, 3.0, 0.0, 0.5)
_PRIOR_STRENGTH = 0.5


def _expand_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return word indices and terms: each word, plus its proper prefixes with ``STEM_WILDCARD``."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.arange(len(words))]
    terms = [words]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > length))
        stems = pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, length)
        terms.append(pc.binary_join_element_wise(stems, STEM_WILDCARD, ""))
    return np.concatenate(word_indices), pa.concat_arrays(terms)


def _find_punctuation(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return punctuation positions and symbols, treating a single-line quotation as one clause."""
    symbols = np.frombuffer(
        words.data.tobytes().translate(_PUNCTUATION_TABLE), np.uint8
    )
    positions = np.flatnonzero(symbols != 0)
    symbols = symbols[positions]
    is_closing = (symbols == grammar.OPEN_QUOTE) & ~np.isin(
        words.data[positions - 1], list(b" \t\n(:")
    )
    symbols[is_closing] = grammar.CLOSE_QUOTE

    line_ids = np.cumsum(words.data[positions] == ord("\n"))
    line_ids += np.searchsorted(words.text_starts, positions, "right")
    quote_idx = np.flatnonzero(is_closing | (symbols == grammar.OPEN_QUOTE))
    left, right = quote_idx[:-1], quote_idx[1:]
    is_pair = (
        ~is_closing[left] & is_closing[right] & (line_ids[left] == line_ids[right])
    )
    symbols[ragged.concat_ranges(left[is_pair] + 1, (right - left - 1)[is_pair])] = (
        grammar.PAUSE
    )
    return positions, symbols


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar automaton, learned ``insults`` with their weights, and a calibration curve.

    The default model uses only the built-in English lexicon and needs no training.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = _PRIOR_CURVE
    automaton: grammar.Automaton = field(default_factory=grammar.Automaton)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the grammar symbol and weight of each word."""
        lexicon = {
            term: (grammar.INSULT, weight) for term, weight in self.insults.items()
        }
        for symbol, builtin_words in grammar.WORDS_BY_SYMBOL.items():
            lexicon |= dict.fromkeys(builtin_words.split(), (symbol, 1.0))
        # Prefilter: a word can only match a lexicon entry that shares its prefix.
        prefixes = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTHS[0])
        lexicon_prefixes = pa.array([term[: _STEM_LENGTHS[0]] for term in lexicon])
        candidates = pc.indices_nonzero(pc.is_in(prefixes, lexicon_prefixes)).to_numpy()
        source_idx, terms = _expand_terms(words.take(candidates))
        entry_idx = pc.index_in(terms, pa.array(list(lexicon))).fill_null(-1).to_numpy()
        word_idx = candidates[source_idx[entry_idx >= 0]]
        matches = np.array([*lexicon.values()])[entry_idx[entry_idx >= 0]]
        symbols = np.zeros(len(words), np.uint8)
        weights = np.ones(len(words))
        symbols[word_idx], weights[word_idx] = matches.T
        return symbols, weights

    def clause_figures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibration features and matched clause count for each text."""
        words = Words.folded(pc.replace_substring_regex(texts, "[“”„«»]", '"'))
        positions, symbols, weights = self._symbols(words)
        text_idx = np.searchsorted(words.text_starts, positions, "right") - 1
        clause_offsets = ragged.run_offsets(
            text_idx, np.cumsum(symbols == grammar.CLAUSE_END)
        )
        has_trigger = (
            ragged.segment_sums(np.isin(symbols, grammar.TRIGGERS), clause_offsets) > 0
        )
        starts = clause_offsets[:-1][has_trigger]
        ends = clause_offsets[1:][has_trigger]
        scores = [
            self.automaton.score(
                symbols[start:end].tolist(), weights[start:end].tolist()
            )
            for start, end in zip(starts, ends)
        ]
        total_scores = np.bincount(text_idx[starts], scores, len(texts))
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx[starts], scores)
        density = 100 * total_scores / np.maximum(np.diff(words.offsets), 100)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p([total_scores, density, max_scores]).T]
        )
        return features, np.bincount(
            text_idx[starts][np.greater(scores, 0)], minlength=len(texts)
        )

    def _symbols(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ordered positions, symbols and weights of punctuation and words at or near a cue."""
        encoded = words.strings().dictionary_encode()
        vocab_symbols, vocab_weights = self.look_up(encoded.dictionary)
        vocab_idx = encoded.indices.to_numpy()
        cumulative_cues = np.pad(
            ragged.lengths_to_offsets(vocab_symbols[vocab_idx] > 0),
            grammar.CONTEXT_WINDOW,
            "edge",
        )
        word_idx = np.flatnonzero(
            cumulative_cues[2 * grammar.CONTEXT_WINDOW + 1 :]
            > cumulative_cues[: len(vocab_idx)]
        )

        punct_positions, punct_symbols = _find_punctuation(words)
        positions = np.concatenate([words.starts[word_idx], punct_positions])
        symbols = np.concatenate([vocab_symbols[vocab_idx[word_idx]], punct_symbols])
        weights = np.concatenate(
            [vocab_weights[vocab_idx[word_idx]], np.ones(len(punct_symbols))]
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], symbols[order], weights[order]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _find_term_hits(
    texts: pa.Array, candidates: pa.Array | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and term of each hit, counting each distinct word once per text."""
    words = Words.folded(texts)
    encoded = words.strings().dictionary_encode()
    text_idx = ragged.parent_indices(np.diff(words.offsets))
    pair_keys = np.sort(encoded.indices.to_numpy() * np.int64(len(texts)) + text_idx)
    vocab_idx, text_idx = np.divmod(
        pair_keys[ragged.run_offsets(pair_keys)[:-1]], len(texts)
    )
    posting_offsets = np.searchsorted(vocab_idx, np.arange(len(encoded.dictionary) + 1))
    source_idx, terms = _expand_terms(encoded.dictionary)
    if candidates is not None:
        is_candidate = pc.is_in(terms, candidates)
        source_idx = source_idx[is_candidate.to_numpy(zero_copy_only=False)]
        terms = terms.filter(is_candidate)
    doc_freqs = np.diff(posting_offsets)[source_idx]
    return text_idx[
        ragged.concat_ranges(posting_offsets[source_idx], doc_freqs)
    ], terms.take(ragged.parent_indices(doc_freqs))


def _compute_log_odds(toxic_hits, clean_hits, toxic_fraction: float):
    """Return the log odds that a term is an insult. Accepts arrays or columns."""
    toxic_weight = math.log(0.95 / toxic_fraction)
    clean_weight = math.log((1 - toxic_fraction) / 0.05)
    return toxic_hits * toxic_weight - clean_hits * clean_weight


def _shortlist_terms(
    uncovered_df: DataFrame, clean_df: DataFrame, toxic_fraction: float
) -> pa.Table:
    """Return the top terms by log odds, with total clean hits and hits per uncovered toxic text."""

    def extract_hits(batch: pa.RecordBatch) -> tasks.Columns:
        text_idx, terms = _find_term_hits(batch["text"])
        return terms, batch["row_hash"].take(text_idx)

    hits_df = tasks.map_slices(
        uncovered_df, "text", extract_hits, "term string, text long", 2**19
    )
    hits_df = stage(hits_df, "hits").frame
    frequent_terms = hits_df.groupBy("term").count().filter("count > 2")
    frequent_terms = (
        frequent_terms.orderBy(desc("count"), "term").limit(_MAX_CANDIDATES).toArrow()
    )
    broadcast_terms = clean_df.sparkSession.sparkContext.broadcast(
        tasks.get_column_array(frequent_terms, "term")
    )

    def count_hits_by_term(batch: pa.RecordBatch) -> tasks.Columns:
        terms = _find_term_hits(batch["text"], broadcast_terms.value)[1]
        return pc.value_counts(pc.index_in(terms, broadcast_terms.value)).flatten()

    term_counts = tasks.map_slices(
        clean_df.select("text"), "text", count_hits_by_term, "term int, hits long"
    )
    term_counts = term_counts.groupBy("term").agg(F.sum("hits").alias("hits")).toArrow()
    broadcast_terms.destroy()
    clean_hits = np.zeros(len(frequent_terms), np.int64)
    clean_hits[term_counts["term"].to_numpy()] = term_counts["hits"].to_numpy()
    log_odds = _compute_log_odds(
        frequent_terms["count"].to_numpy(), clean_hits, toxic_fraction
    )
    top_idx = np.argsort(-log_odds, kind="stable")[:_SHORTLIST_SIZE]
    terms = frequent_terms.append_column("clean_hits", [clean_hits]).take(
        top_idx[log_odds[top_idx] > 0]
    )
    return (
        hits_df.join(broadcast(clean_df.sparkSession.createDataFrame(terms)), "term")
        .groupBy("term", "clean_hits", "text")
        .agg(count(lit(1)).alias("hits"))
        .toArrow()
    )


def _select_insults(shortlist: pa.Table, toxic_fraction: float) -> dict[str, float]:
    """Greedily select the terms with the highest log odds on toxic texts not yet covered.

    Excluding covered texts avoids learning ordinary words from a heavily duplicated toxic text.
    The log-odds threshold corrects for multiple comparisons across the candidates. Ties between
    stems go to the longest, which matches the fewest other words.
    """
    shortlist = shortlist.sort_by([("term", "descending")])
    encoded = tasks.get_column_array(shortlist, "term").dictionary_encode()
    term_idx, hits = encoded.indices.to_numpy(), shortlist["hits"].to_numpy()
    clean_hits = shortlist["clean_hits"].to_numpy()[ragged.run_offsets(term_idx)[:-1]]
    _, text_idx = np.unique(shortlist["text"].to_numpy(), return_inverse=True)
    coverage, insults = np.zeros(len(text_idx)), {}
    while len(term_idx) and len(insults) < _MAX_LEARNED_TERMS:
        uncovered_hits = np.bincount(
            term_idx, hits * (coverage[text_idx] < _MIN_HITS_TO_COVER), len(clean_hits)
        )
        precision = uncovered_hits / (uncovered_hits + clean_hits + 0.5)
        log_odds = _compute_log_odds(uncovered_hits, clean_hits, toxic_fraction) * (
            precision >= _MIN_PRECISION
        )
        best_idx = log_odds.argmax()
        if log_odds[best_idx] < math.log(_MAX_CANDIDATES):
            break
        insults[encoded.dictionary[best_idx].as_py()] = float(precision[best_idx])
        coverage[text_idx[term_idx == best_idx]] += hits[term_idx == best_idx]
        term_idx, text_idx, hits = (
            values[term_idx != best_idx] for values in (term_idx, text_idx, hits)
        )
    return insults


def _with_calibration_features(sample_df: DataFrame, model: ToxicityModel) -> DataFrame:
    def extract_features(texts: pa.Array) -> tasks.Columns:
        return texts, model.clause_figures(texts)[0].tolist()

    return tasks.derive_columns(
        sample_df, "text", extract_features, "text string, inputs array<double>"
    )


def _fit_calibration_curve(examples: pa.Table) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularised towards the prior curve."""
    features = (
        tasks.get_column_array(examples, "inputs")
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_CURVE))
    )
    labels = examples["label"].to_numpy()
    coefs = np.array(_PRIOR_CURVE)
    for _ in range(100):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefs - _PRIOR_CURVE
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1)
    return tuple(coefs.tolist())


def fit_toxicity(
    docs_df: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Learn insults and calibration from at most ``max_rows`` labelled documents, sampled by hash.

    ``labels`` has one ``label`` per ``doc_id``, 1 for toxic. Duplicate texts count once. Empty
    labels give the default model; with only one class, no insults are learned.
    """
    with files.scratch_scope():
        sampled_labels = stage(
            labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows), "labels"
        )
        labelled_df = corpus.select_doc_texts(docs_df).join(
            corpus.broadcast_if_small(sampled_labels), "doc_id"
        )
        labelled_df = (
            labelled_df.select("label", "text")
            .distinct()
            .withColumn("row_hash", xxhash64("text"))
        )
        text_length = F.length("text")
        staged = stage(
            labelled_df,
            "sample",
            toxic=F.sum(text_length * col("label")),
            all=F.sum(text_length),
        )
        sample_df, model = (
            corpus.coalesce_by_row_count(staged.frame, staged.rows),
            ToxicityModel(),
        )

        toxic_fraction = (staged.figures["toxic"] or 0) / (staged.figures["all"] or 1)
        if 0 < toxic_fraction < _MIN_PRECISION:
            toxic_df = _with_calibration_features(sample_df.filter("label = 1"), model)
            uncovered_df = toxic_df.filter(
                col("inputs")[1] < math.log1p(_MIN_HITS_TO_COVER)
            )
            shortlist = _shortlist_terms(
                uncovered_df, sample_df.filter("label = 0"), toxic_fraction
            )
            model = ToxicityModel(_select_insults(shortlist, toxic_fraction))
        examples = (
            _with_calibration_features(sample_df, model)
            .select("label", "inputs")
            .toArrow()
        )
    return replace(model, curve=_fit_calibration_curve(examples))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (0 to 1) and matched clause count ``n_clauses``.

    Scoring depends only on the text and requires no shuffle. Null or empty texts score the same as
    texts with no matches. Null and duplicate ids pass through.
    """

    def score_batch(texts: pa.Array) -> tasks.Columns:
        features, n_clauses = model.clause_figures(texts)
        return _logistic(features @ model.curve), n_clauses

    return tasks.derive_columns(
        corpus.select_doc_texts(docs_df),
        "text",
        score_batch,
        "score double, n_clauses long",
    )
