"""Score toxicity by comparing language models of toxic and non-toxic text.

Both are Kneser-Ney bigram models, and the margin is the difference of their per-word
log-likelihoods. Toxic text consists mostly of neutral words, whose sampling noise would mask the
few discriminative ones. Rare and neutral terms are therefore pooled: each word maps to itself or
to one of its stems, whichever differs most significantly between classes in the labelled data. If
none is significant, the word backs off to a shared out-of-vocabulary symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.kernels import apply_kernel, map_slices, sanitize_text
from ticketgrid.llm.kneser_ney import ClassBigramModels
from ticketgrid.llm.pieces import WORD_BYTES, Pieces, split_words
from ticketgrid.llm.shingles import min_shingle_hash
from ticketgrid.llm.tables import stored
from ticketgrid.llm.training import (
    Calibration,
    sample_labelled_examples,
    materialize_examples,
)

_START, _OTHER, _FIRST_TERM = 0, 1, 2
_STEM_LENGTHS = (6, 5, 4, 3)
# Non-ASCII punctuation that would otherwise stay attached to a word.
_UNICODE_PUNCTUATION = "“”„‘’«»…—–¡¿"
# A term is discriminative if its G statistic is significant at p < 1e-5 and its rate in one class
# is at least _MIN_RATE_RATIO times its rate in the other.
_MIN_EVIDENCE = 20.0
_MIN_RATE_RATIO = 8.0
# Added to each text's word count so that one borderline word can't flag a very short text as toxic.
_DAMPING_WORDS = 50


def _words(texts: pa.Array) -> Pieces:
    words = split_words(pc.utf8_lower(texts), WORD_BYTES)
    return Pieces(
        pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION), words.codes, words.bounds
    )


def _count_by_class(
    values: np.ndarray, is_toxic: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    """Count occurrences of each value in ``range(size)`` in non-toxic and toxic text."""
    counts = np.bincount(2 * values + is_toxic, minlength=2 * size)
    return {"n0": counts[0::2], "n1": counts[1::2]}


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents that contain each word, per class."""
    for examples in batches:
        words = _words(examples["text"])
        is_toxic = np.asarray(examples["label"])
        doc_word_keys = np.sort(words.owners << 32 | words.codes)
        doc_word_keys = doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0]
        counts = _count_by_class(
            doc_word_keys & 0xFFFFFFFF,
            is_toxic[doc_word_keys >> 32],
            len(words.distinct),
        )
        yield pa.record_batch({"term": words.distinct, **counts})


def _sum_class_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


@dataclass(frozen=True)
class Lexicon:
    """The model vocabulary, most significant term first. Each term is in `words` or `stems`."""

    words: pa.Array
    stems: pa.Array

    @classmethod
    def fit(cls, examples: DataFrame, max_terms: int) -> Self:
        """Select up to `max_terms` discriminative terms, ranked by G statistic."""
        partial_counts = map_slices(
            examples, _count_document_frequencies, "term string, n0 bigint, n1 bigint"
        )
        words = stored(_sum_class_counts(partial_counts, "term"), "toxicity-words")
        non_toxic_total, toxic_total = _sum_class_counts(words).first()
        if not (non_toxic_total and toxic_total):
            return cls(pa.array([], pa.string()), pa.array([], pa.string()))
        stem_length = F.explode(F.lit(list(_STEM_LENGTHS)))
        stems = words.withColumn("length", stem_length).filter(
            "char_length(term) >= length"
        )
        stems = _sum_class_counts(
            stems.withColumn("term", F.expr("left(term, length)")), "term"
        )
        terms = words.withColumn("stem", F.lit(False)).union(
            stems.withColumn("stem", F.lit(True))
        )

        pooled_rate = (F.col("n0") + F.col("n1")) / (non_toxic_total + toxic_total)
        rates = {"n0": F.col("n0") / non_toxic_total, "n1": F.col("n1") / toxic_total}
        g_statistic = 2 * sum(
            F.zeroifnull(F.col(name) * F.log(rate / pooled_rate))
            for name, rate in rates.items()
        )
        meets_rate_ratio = F.greatest(*rates.values()) >= _MIN_RATE_RATIO * F.least(
            *rates.values()
        )
        discriminative_terms = terms.filter(
            meets_rate_ratio & (g_statistic >= _MIN_EVIDENCE)
        )
        ranked_terms = discriminative_terms.orderBy(
            g_statistic.desc(), F.desc("stem"), F.desc("term")
        )
        rows = ranked_terms.limit(max_terms).collect()
        return cls(
            words=pa.array(
                [None if row.stem else row.term for row in rows], pa.string()
            ),
            stems=pa.array(
                [row.term if row.stem else None for row in rows], pa.string()
            ),
        )

    @property
    def n_symbols(self) -> int:
        """The vocabulary size, including the start-of-text and out-of-vocabulary symbols."""
        return _FIRST_TERM + len(self.words)

    def _symbols(self, words: pa.Array) -> np.ndarray:
        stems = (pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS)
        term_indices = [
            pc.index_in(words, self.words),
            *[pc.index_in(s, self.stems) for s in stems],
        ]
        return (
            pc.add(pc.min_element_wise(*term_indices), _FIRST_TERM)
            .fill_null(_OTHER)
            .to_numpy()
        )

    def bigrams(self, words: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both symbols of each distinct bigram, and the index of the bigram ending at each word."""
        symbols = self._symbols(words.distinct)[words.codes]
        previous = np.append(_START, symbols)
        previous[words.bounds] = _START
        bigrams = pa.array(previous[:-1] * self.n_symbols + symbols).dictionary_encode()
        return (
            *np.divmod(bigrams.dictionary.to_numpy(), self.n_symbols),
            bigrams.indices.to_numpy(),
        )

    def tally_bigrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count occurrences of each bigram, per class."""
        for examples in batches:
            words = _words(examples["text"])
            is_toxic = np.asarray(examples["label"])
            previous, symbols, bigram_indices = self.bigrams(words)
            counts = _count_by_class(
                bigram_indices, is_toxic[words.owners], len(symbols)
            )
            yield pa.record_batch({"previous": previous, "symbol": symbols, **counts})


def _log_likelihood_ratio(
    text: Column | str, lexicon: Lexicon, models: ClassBigramModels
) -> Column:
    """Return the toxic minus non-toxic log-likelihood per word, or null if there are no words."""

    def kernel(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        previous, symbols, bigram_indices = lexicon.bigrams(words)
        non_toxic_logp, toxic_logp = np.log(models.probabilities(previous, symbols))
        margins = words.total((toxic_logp - non_toxic_logp)[bigram_indices]) / (
            words.counts + _DAMPING_WORDS
        )
        return pa.array(margins, mask=words.counts == 0)

    return apply_kernel(sanitize_text(text), lambda: kernel, "double")


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: a lexicon, per-class language models and a calibration curve."""

    lexicon: Lexicon
    models: ClassBigramModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 200_000,
        max_terms: int = 50_000,
        max_bigrams: int = 500_000,
    ) -> Self:
        """Train on up to `max_examples` documents whose `label_col` is 1 (toxic) or 0.

        Counts are aggregated in Spark; `max_terms` and `max_bigrams` limit the size of the model
        sent to tasks. Exact duplicates and most near-duplicates count once, as otherwise every word
        of a heavily duplicated text would look discriminative. If either class is missing, all
        texts with words get the same score, which is below 0.5 if no example is toxic.
        """
        sampled = sample_labelled_examples(docs, labels, label_col, max_examples)
        duplicate_groups = sampled.withColumn(
            "family", min_shingle_hash("text")
        ).groupBy("family", "label")
        deduplicated = duplicate_groups.agg(F.min("text").alias("text"))
        examples = materialize_examples(deduplicated, "toxicity-examples", max_examples)
        lexicon = Lexicon.fit(examples, max_terms)
        schema = "previous bigint, symbol bigint, n0 bigint, n1 bigint"
        partial_counts = map_slices(examples, lexicon.tally_bigrams, schema)
        counts = stored(
            _sum_class_counts(partial_counts, "previous", "symbol"), "toxicity-bigrams"
        )
        models = ClassBigramModels.fit(
            counts, lexicon.n_symbols, max_bigrams, wildcard=_OTHER
        )
        margin = F.coalesce(_log_likelihood_ratio("text", lexicon, models), F.lit(0.0))
        return cls(lexicon, models, Calibration.fit(examples, [margin], prior=0.1))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
        margin = _log_likelihood_ratio(text, self.lexicon, self.models)
        return F.coalesce(self.calibration.probability([margin]), F.lit(0.0))
