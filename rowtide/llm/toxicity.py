"""Toxicity scoring based on fuzzy lexicon matching, with each match weighted by its surrounding context."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    NON_ALPHANUMERIC,
    LocalCacheMixin,
    MemoizedFunction,
    TokenizedTexts,
    to_binary_array,
    distinct,
    sigmoid,
    to_byte_buffer,
)
from rowtide.llm.corpus import TEXT_KEY, broadcast_if_small, join_labels, select_texts
from rowtide.llm.levenshtein import MAX_TERM_LENGTH, Trie
from rowtide.llm.tasks import map_partitions, map_texts
from rowtide.operators.rows import aggregate, extend, select_columns, union
from rowtide.settings import broadcast_keys
from rowtide.workspace import materialize_with_metrics, written

_QUOTATION_MARKS = r"«[ \x{A0}]?|[ \x{A0}]?»|[“”„‘’]"
_OTHER_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_IS_LETTER = ~np.isin(np.arange(256), list(NON_ALPHANUMERIC))

# Priors: one in _WORDS_PER_TERM words is abusive, and _TERM_PRECISION of the documents containing it are toxic.
_WORDS_PER_TERM = 2000
_TERM_PRECISION = 0.95
_MIN_SUPPORT = 2
_MIN_PROBABILITY = 0.2
_MAX_PROBABILITY = 0.999


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for the odds that a match is abusive, based on the ``window_words`` words on either side of it."""

    window_words: int = 8
    quoted: float = 0.03
    """Applied when the match is inside quotation marks."""
    reported: float = 0.2
    reporting_words: Sequence[str] = tuple(
        "said says called calls wrote quoted quote word words term slur".split()
    )
    addressed: float = 4.0
    """Applied when an unquoted match is near a word that addresses the reader."""
    addressing_words: Sequence[str] = ("you", "your", "yours", "yourself", "u", "ur")


class Lexicon(LocalCacheMixin):
    """Maps each lowercase term to the probabilities that a word at edit distance 0, 1, ... is abusive.

    The length of that list determines the term's maximum edit distance. ``innocent`` is an allowlist of words that
    are never treated as misspellings.
    """

    def __init__(
        self, chances: Mapping[str, Sequence[float]], innocent: Iterable[str] = ()
    ):
        self.chances = dict(chances)
        self.innocent = frozenset(innocent) - set(chances)
        self.trie = Trie({term: len(probs) - 1 for term, probs in self.chances.items()})

    @classmethod
    def from_terms(cls, terms: Iterable[str], innocent: Iterable[str] = ()) -> Lexicon:
        """Build a lexicon from a plain word list, using the default priors."""
        return cls(
            {
                term.lower(): [
                    _TERM_PRECISION * prior for prior in _edit_distance_priors(term)
                ]
                for term in terms
            },
            innocent,
        )

    @cached_property
    def chance_of(self) -> MemoizedFunction:
        """A memoized function that returns the highest match probability for each word."""

        def get_best_match_probs(space_terminated_words: list[bytes]) -> pa.Array:
            words = [word[:-1].decode() for word in space_terminated_words]
            best_probs = np.zeros(len(space_terminated_words), np.float32)
            for word_idx, term_idx, distance in zip(*self.trie.search(words)):
                if words[word_idx] not in self.innocent:
                    best_probs[word_idx] = max(
                        best_probs[word_idx],
                        self.chances[self.trie.terms[term_idx]][distance],
                    )
            return pa.array(best_probs)

        return MemoizedFunction(get_best_match_probs, max_bytes=16 << 20)


@dataclass(frozen=True)
class StoredLexicon:
    """A ``Lexicon`` too large for one broadcast. ``terms`` is a ``(term, chances)`` table searched in partitions.

    Tasks filter out the ``common_innocent`` words locally. If the allowlist is larger, ``innocent`` holds every
    allowlisted ``word``, and an anti join removes their matches. The tables are stored in the shared folder and are
    scoped to the session that created them.
    """

    terms: DataFrame
    n_passes: int
    common_innocent: Sequence[str]
    innocent: DataFrame | None

    def parts(self) -> Iterator[Lexicon]:
        return (
            Lexicon(dict(partition), self.common_innocent)
            for partition in _collect_term_partitions(self.terms, self.n_passes)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model that scores texts from their lexicon matches.

    A text's evidence is the negative log probability that none of its matched words is abusive, using each word's
    highest-weighted context. ``weights`` holds the intercept and the coefficients for log evidence and log length.
    With the defaults, length is ignored and even odds score 0.5.
    """

    lexicon: Lexicon | StoredLexicon
    context: ContextWeights = ContextWeights()
    weights: tuple[float, float, float] = (-2 * math.log(math.log(2)), 2.0, 0.0)

    def assess(self, batch: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's score, evidence, word count, match count and quoted match count."""
        if isinstance(self.lexicon, StoredLexicon):
            raise TypeError("a stored lexicon is searched by Spark: use score_toxicity")
        n_words, text_indices, _, *match_metrics = _match_batch(
            batch, self.lexicon, self.context
        )
        evidence, *counts = (
            np.bincount(text_indices, metric, len(batch)).astype(metric.dtype)
            for metric in match_metrics
        )
        return (
            _compute_scores(evidence, n_words, self.weights),
            evidence,
            n_words,
            *counts,
        )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    terms_per_pass: int = 20_000,
) -> Lexicon | StoredLexicon:
    """Learn abusive terms, in any language, from all documents that ``labels`` marks with 1 (toxic) or 0.

    Candidates are words that occur in at least two toxic texts, and in more toxic texts than clean ones. Texts are
    deduplicated per label. A candidate's confidence reflects how significantly it is associated with toxic texts,
    alone or together with its misspellings. Fuzzy matches that the labels show to be clean are allowlisted, and the
    rarest fuzzy matches are used to estimate the reliability of unseen ones.
    Null and conflicting labels are ignored. The lexicon is empty unless both classes occur.

    About ``terms_per_pass`` terms and ``spark.rowtide.broadcastKeys`` allowlisted words are broadcast at a time. If
    either limit is exceeded, the result is a ``StoredLexicon``, which produces the same scores.
    """
    word_counts = written(
        _count_words_by_label(
            join_labels(documents, labels, label).select("text", "label").distinct()
        )
    )
    n_toxic, n_clean = (
        word_counts.filter("word = ''")
        .selectExpr("sum(support)", "sum(n_clean)")
        .first()
    )
    if not (n_toxic and n_clean):
        return Lexicon({})
    base_rate = n_toxic / (n_toxic + n_clean)
    vocabulary = word_counts.filter("word != ''")
    candidates = vocabulary.filter(f"support >= {_MIN_SUPPORT} AND support > n_clean")
    candidate_partitions = _collect_term_partitions(
        select_columns(candidates, term="word"),
        1 + candidates.count() // terms_per_pass,
    )
    tries = (
        Trie({row.term: len(_edit_distance_priors(row.term)) - 1 for row in partition})
        for partition in candidate_partitions
    )
    fuzzy_matches = union(
        written(_find_fuzzy_matches(vocabulary, trie)) for trie in tries
    )
    terms, term_metrics = materialize_with_metrics(
        written, _select_supported_terms(fuzzy_matches, base_rate), n="count(*)"
    )
    # Words seen once are not allowlisted, so training texts get about as many false matches as unseen texts will.
    clean_matches = fuzzy_matches.filter("n_clean >= greatest(support, 2)")
    allowlist = clean_matches.join(
        broadcast_if_small(terms.select("term"), term_metrics["n"]), "term", "semi"
    )
    allowlist, allowlist_metrics = materialize_with_metrics(
        written, allowlist.select("word", "n_clean").distinct(), n="count(*)"
    )
    n_common = min(allowlist_metrics["n"], broadcast_keys(documents.sparkSession))
    common_words = (
        allowlist.orderBy(F.desc("n_clean"), "word")
        .limit(n_common)
        .toArrow()["word"]
        .to_pylist()
    )
    n_passes = 1 + term_metrics["n"] // terms_per_pass
    can_broadcast_allowlist = n_common == allowlist_metrics["n"]
    lexicon = StoredLexicon(
        terms,
        n_passes,
        common_words,
        None if can_broadcast_allowlist else allowlist.select("word"),
    )
    return (
        next(lexicon.parts()) if n_passes == 1 and can_broadcast_allowlist else lexicon
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    context: ContextWeights = ContextWeights(),
    **lexicon_options,
) -> ToxicityModel:
    """Run ``learn_lexicon``, then fit the weights for evidence and text length on all labelled documents.

    The regression is fitted to a histogram of log evidence and log length, whose size does not grow with the corpus.
    """
    base_model = ToxicityModel(
        learn_lexicon(documents, labels, label=label, **lexicon_options), context
    )
    examples = select_columns(
        join_labels(documents, labels, label),
        "doc_id",
        "label",
        "text",
        text_key=TEXT_KEY,
    )
    matched = _score_texts(
        examples, base_model, "doc_id long, label int, text_key long"
    ).filter("evidence > 0")
    binned = select_columns(
        matched,
        "label",
        evidence="round(ln(evidence), 1)",
        n_words="round(ln(n_words), 1)",
    )
    histogram = np.array(
        sorted(aggregate(binned, binned.columns, n="count(*)").collect()), float
    ).reshape(-1, 4)
    return replace(
        base_model,
        weights=_fit_logistic(*histogram.T, prior=np.array(base_model.weights)),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_key``, a ``score`` from 0 to 1 and ``predicted`` (1 if score >= 0.5) for every row.

    ``evidence``, ``n_words``, ``n_matches`` and ``n_quoted`` explain the score, which depends only on the text.
    A text without matches, such as a null or empty one, scores 0.
    """
    scored = _score_texts(
        select_texts(documents, text_key=TEXT_KEY), model, "doc_id long, text_key long"
    )
    return extend(scored, predicted="CAST(score >= 0.5 AS INT)")


def _score_texts(
    df: DataFrame, model: ToxicityModel, passthrough_schema: str
) -> DataFrame:
    schema = f"{passthrough_schema}, score double, evidence double, n_words long, n_matches long, n_quoted long"
    if isinstance(model.lexicon, StoredLexicon):
        return _score_texts_in_passes(df, model, passthrough_schema, schema)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        df,
        lambda batch: (
            *batch.drop_columns("text").columns,
            *broadcast_model.value.assess(batch["text"]),
        ),
        schema,
    )


def _score_texts_in_passes(
    df: DataFrame, model: ToxicityModel, passthrough_schema: str, schema: str
) -> DataFrame:
    """Score texts with one pass per lexicon partition, keeping only each word's best match across partitions."""
    lexicon = model.lexicon
    weights = model.weights
    measures = ("evidence", "n_matches", "n_quoted")

    def count_words(batch):
        return *batch.drop_columns("text").columns, _read(batch["text"])[0].counts

    def score_batches(batches):
        for batch in batches:
            *passthrough_columns, n_words = batch.drop_columns(measures).columns
            evidence, *counts = (
                batch[name].fill_null(0).to_numpy() for name in measures
            )
            yield *passthrough_columns, _compute_scores(
                evidence, n_words.to_numpy(), weights
            ), evidence, n_words, *counts

    matches = union(
        written(_find_matched_words(df, partition, model.context))
        for partition in lexicon.parts()
    )
    if lexicon.innocent is not None:
        matches = matches.join(lexicon.innocent, "word", "anti")
    best_matches = aggregate(
        matches,
        ["doc_id", "text_key", "word"],
        **{name: f"max({name})" for name in measures},
    )
    totals = aggregate(
        best_matches,
        ["doc_id", "text_key"],
        **{name: f"sum({name})" for name in measures},
    )
    totals, metrics = materialize_with_metrics(written, totals, n="count(*)")
    lengths = map_texts(df, count_words, f"{passthrough_schema}, n_words long")
    join_condition = lengths["doc_id"].eqNullSafe(totals["doc_id"]) & (
        lengths["text_key"] == totals["text_key"]
    )
    joined = lengths.join(
        broadcast_if_small(totals, metrics["n"]), join_condition, "left"
    )
    return map_partitions(
        joined.drop(totals["doc_id"], totals["text_key"]), score_batches, schema
    )


def _find_matched_words(
    df: DataFrame, lexicon: Lexicon, context: ContextWeights
) -> DataFrame:
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(lexicon)

    def find_matches(batch):
        _, text_indices, *match_columns = _match_batch(
            batch["text"], broadcast_lexicon.value, context
        )
        return (
            batch["doc_id"].take(text_indices),
            batch["text_key"].take(text_indices),
            *match_columns,
        )

    schema = "doc_id long, text_key long, word string, evidence double, n_matches long, n_quoted long"
    return map_texts(df, find_matches, schema)


def _compute_scores(
    evidence: np.ndarray, n_words: np.ndarray, weights: Sequence[float]
) -> np.ndarray:
    (bias, evidence_weight, length_weight), has_match, scores = (
        weights,
        evidence > 0,
        np.zeros(len(evidence)),
    )
    logits = (
        bias
        + evidence_weight * np.log(evidence[has_match])
        + length_weight * np.log(n_words[has_match])
    )
    scores[has_match] = sigmoid(logits)
    return scores


def _read(batch: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase words. Also return the indices of the words that open and close quotations."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(batch), _QUOTATION_MARKS, '"')
    normalized = pc.binary_join_element_wise(
        "", pc.replace_substring_regex(normalized, _OTHER_PUNCTUATION, " "), "", " "
    )
    data, offsets = to_byte_buffer(normalized)

    def find_positions(chars: bytes) -> np.ndarray:
        return np.concatenate([np.flatnonzero(data == char) for char in chars])

    # A symbol that masks a letter, as in "st*pid", does not split the word and counts as one edit.
    symbol_positions, data = find_positions(b"*@$!"), data.copy()
    data[
        symbol_positions[
            _IS_LETTER[data[symbol_positions - 1]]
            & _IS_LETTER[data[symbol_positions + 1]]
        ]
    ] = ord("0")
    words = TokenizedTexts(to_binary_array(data, offsets), NON_ALPHANUMERIC)
    quote_positions = np.sort(find_positions(b"\"'"))
    before = data[quote_positions - 1]
    after = data[quote_positions + 1]
    quote_starts = quote_positions[~_IS_LETTER[before] & _IS_LETTER[after]]
    quote_ends = quote_positions[(before > ord(" ")) & ~_IS_LETTER[after]]
    return words, words.begun_before(quote_starts), words.begun_before(quote_ends) - 1


def _match_batch(
    batch: pa.Array, lexicon: Lexicon, context: ContextWeights
) -> tuple[np.ndarray, ...]:
    """Return each text's word count, followed by columns with one row per distinct matched word in each text.

    The columns are the text index, word, evidence, match count and quoted match count.
    """
    words, quote_starts, quote_ends = _read(batch)
    encoded = words.array().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    probs = lexicon.chance_of(encoded.dictionary).to_numpy()[word_ids]
    match_positions = np.flatnonzero(probs)
    text_indices = np.searchsorted(words.first, match_positions, "right") - 1
    window_starts = np.maximum(
        match_positions - context.window_words, words.first[text_indices]
    )
    window_ends = np.minimum(
        match_positions + context.window_words, words.first[text_indices + 1] - 1
    )

    def count_between(
        positions: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(positions, last, "right") - np.searchsorted(
            positions, first
        )

    def has_cue_in_window(cues: Sequence[str]) -> np.ndarray:
        is_cue = pc.is_in(
            encoded.dictionary,
            pa.array([f"{cue} ".encode() for cue in cues], pa.large_binary()),
        )
        return (
            count_between(
                np.flatnonzero(is_cue.to_numpy(zero_copy_only=False)[word_ids]),
                window_starts,
                window_ends,
            )
            > 0
        )

    last_quote_start = np.concatenate(([-1], quote_starts))[
        np.searchsorted(quote_starts, match_positions, "right")
    ]
    is_quoted = (
        (last_quote_start >= window_starts)
        & (count_between(quote_ends, last_quote_start, match_positions - 1) == 0)
        & (count_between(quote_ends, match_positions, window_ends) > 0)
    )
    factors = np.where(
        is_quoted,
        context.quoted,
        np.where(has_cue_in_window(context.addressing_words), context.addressed, 1.0),
    )
    factors *= np.where(
        has_cue_in_window(context.reporting_words), context.reported, 1.0
    )
    odds = (
        factors
        * probs[match_positions]
        / (1 - np.minimum(probs[match_positions], _MAX_PROBABILITY))
    )

    text_word_keys, key_indices = np.unique(
        text_indices << 32 | word_ids[match_positions], return_inverse=True
    )
    max_odds = np.zeros(len(text_word_keys))
    np.maximum.at(max_odds, key_indices, odds)
    # Round to multiples of a power of two so that sums are exact and do not depend on the rest of the batch.
    evidence = np.round(4096 * np.log1p(max_odds)) / 4096
    counts = (
        np.bincount(indices, minlength=len(text_word_keys))
        for indices in (key_indices, key_indices[is_quoted])
    )
    matched_words = pc.ascii_rtrim(
        encoded.dictionary.take(text_word_keys & 0xFFFFFFFF).cast(pa.string()), " "
    )
    return words.counts, text_word_keys >> 32, matched_words, evidence, *counts


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the toxic (``support``) and clean texts containing each word. The empty word holds the class totals."""

    def count_batch(batch):
        words = _read(batch["text"])[0]
        encoded = words.array().dictionary_encode()
        is_toxic = batch["label"].to_numpy() == 1
        text_word_keys = distinct(
            words.text_numbers() << 32 | encoded.indices.to_numpy()
        )
        class_counts = np.bincount(
            2 * (text_word_keys & 0xFFFFFFFF) + is_toxic[text_word_keys >> 32],
            minlength=2 * len(encoded.dictionary),
        )
        class_counts = np.concatenate(
            (class_counts, np.bincount(is_toxic, minlength=2))
        )
        vocabulary = pc.ascii_rtrim(encoded.dictionary.cast(pa.string()), " ")
        return (
            pa.concat_arrays([vocabulary, pa.array([""])]),
            class_counts[1::2],
            class_counts[::2],
        )

    partial_counts = map_texts(
        examples, count_batch, "word string, support long, n_clean long"
    )
    filtered_counts = partial_counts.filter(f"char_length(word) <= {MAX_TERM_LENGTH}")
    return aggregate(
        filtered_counts, ["word"], support="sum(support)", n_clean="sum(n_clean)"
    )


def _collect_term_partitions(
    terms: DataFrame, n_partitions: int
) -> Iterator[list[Row]]:
    return (
        terms.filter(f"pmod(xxhash64(term), {n_partitions}) = {partition_id}").collect()
        for partition_id in range(n_partitions)
    )


def _find_fuzzy_matches(vocabulary: DataFrame, trie: Trie) -> DataFrame:
    broadcast_trie = vocabulary.sparkSession.sparkContext.broadcast(trie)

    def find_matches(batches):
        for batch in batches:
            word_indices, term_indices, distances = broadcast_trie.value.search(
                batch["word"].to_numpy(zero_copy_only=False)
            )
            yield *batch.take(word_indices).columns, pa.array(
                broadcast_trie.value.terms, pa.string()
            ).take(term_indices), distances

    schema = "word string, support long, n_clean long, term string, edits int"
    return map_partitions(
        vocabulary.select("word", "support", "n_clean"), find_matches, schema
    )


def _select_supported_terms(fuzzy_matches: DataFrame, base_rate: float) -> DataFrame:
    """Return ``term`` and ``chances`` for every candidate with enough evidence in its fuzzy match counts."""

    def estimate_probabilities(batches):
        for batch in batches:
            probs = []
            for term, term_stats in zip(
                batch["term"].to_pylist(), map(np.array, batch["rings"].to_pylist())
            ):
                counts = np.zeros((len(_edit_distance_priors(term)), 4))
                counts[term_stats[:, 0]] = term_stats[:, 1:]
                probs.append(_estimate_term_probabilities(term, counts, base_rate))
            yield batch["term"], probs

    counts_by_distance = aggregate(
        fuzzy_matches,
        ["term", "edits"],
        support="sum(support)",
        n_clean="sum(n_clean)",
        n_rare="count_if(support + n_clean = 1)",
        n_rare_toxic="count_if(support = 1 AND n_clean = 0)",
    )
    counts_by_term = aggregate(
        counts_by_distance,
        ["term"],
        rings="collect_list(array(edits, support, n_clean, n_rare, n_rare_toxic))",
    )
    return map_partitions(
        counts_by_term, estimate_probabilities, "term string, chances array<double>"
    ).filter("size(chances) > 0")


def _edit_distance_priors(term: str) -> list[float]:
    """Return the prior probability of a true match at each allowed edit distance. Longer terms allow more edits."""
    max_distance = (len(term) >= 4) + (len(term) >= 6)
    return [
        1 - (2.4 * distance / len(term)) ** 2 for distance in range(max_distance + 1)
    ]


def _estimate_term_probabilities(
    term: str, counts_by_distance: np.ndarray, base_rate: float
) -> list[float]:
    """Estimate a term's abuse probability at each edit distance. Return an empty list if the evidence is too weak."""
    support, n_clean, n_rare, n_rare_toxic = counts_by_distance.T
    cum_toxic = support.cumsum()
    cum_clean = n_clean.cumsum()
    precisions = np.clip(
        (cum_toxic + _TERM_PRECISION) / (cum_toxic + cum_clean + 1),
        (1 + base_rate) / 2,
        _TERM_PRECISION,
    )
    log_likelihood_ratios = cum_toxic * np.log(
        precisions / base_rate
    ) + cum_clean * np.log((1 - precisions) / (1 - base_rate))
    posterior = sigmoid(log_likelihood_ratios.max() - math.log(_WORDS_PER_TERM))
    if posterior < _MIN_PROBABILITY:
        return []
    excess_toxic = np.maximum(n_rare_toxic - base_rate * n_rare, 0) / (1 - base_rate)
    reliability = (excess_toxic + 2 * np.array(_edit_distance_priors(term))) / (
        n_rare + 2
    )
    return (
        posterior
        * (support[0] + 1)
        / (support[0] + n_clean[0] + 2)
        * np.minimum.accumulate(reliability)
    ).tolist()


def _fit_logistic(
    labels: np.ndarray, *columns: np.ndarray, prior: np.ndarray, l2_penalty: float = 0.2
) -> tuple[float, ...]:
    """Fit a logistic regression regularised towards ``prior``, and return the intercept and coefficients.

    The last column holds row counts and the others are features. With no rows, the result is ``prior``.
    Each step maximises a quadratic bound on the likelihood, so it cannot overshoot even if the classes are separable.
    """
    features = np.array([np.ones(len(labels)), *columns[:-1]])
    counts = columns[-1]
    weights = prior
    inv_hessian_bound = np.linalg.inv(
        features * counts @ features.T / 4 + l2_penalty * np.eye(len(prior))
    )
    for _ in range(3000):
        gradient = features @ (
            counts * (labels - sigmoid(weights @ features))
        ) - l2_penalty * (weights - prior)
        weights = weights + inv_hessian_bound @ gradient
    return tuple(weights.tolist())
