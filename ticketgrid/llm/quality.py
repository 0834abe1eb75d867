"""Classify text quality by comparing how well two Zstandard dictionaries compress it.

The score is a logistic function of the difference between the two compression ratios.
The ratios may be weighted unequally. This matters for highly repetitive text, which compresses
very well with either dictionary, so an unweighted difference would be inconclusive.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.kernels import Kernel, apply_kernel, sanitize_text
from ticketgrid.llm.pieces import as_list
from ticketgrid.llm.tables import bounded_sample
from ticketgrid.llm.training import (
    Calibration,
    sample_labelled_examples,
    materialize_examples,
)
from ticketgrid.runtime import run_concurrently

# Compress in blocks. Otherwise a long text's own history would outweigh the dictionary,
# and the difference between the ratios would shrink as the text gets longer.
_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
# Zstandard recommends training samples totalling about 100 times the dictionary size.
_SAMPLE_FACTOR = 100
# Additive smoothing: add this many bytes at a 0.5 ratio, so very short texts are weak evidence.
_DAMPING_BYTES = 32


def _build_dictionary(examples: DataFrame, dictionary_bytes: int) -> bytes:
    """Train a compression dictionary on a bounded sample of the examples' blocks."""
    content = examples.select(F.col("text").cast("binary").alias("content"))
    starts = F.sequence(F.lit(1), F.length("content"), F.lit(_BLOCK_BYTES))
    block_array = F.transform(
        starts, lambda start: F.substring("content", start, _BLOCK_BYTES)
    )
    blocks = content.select(F.explode(block_array).alias("block"))
    sampled_blocks = bounded_sample(
        blocks, "block", _SAMPLE_FACTOR * dictionary_bytes // _BLOCK_BYTES
    )
    sorted_blocks = (
        sampled_blocks.select("block", F.xxhash64("block").alias("order"))
        .toArrow()
        .sort_by("order")
    )
    samples = as_list(sorted_blocks["block"].combine_chunks())
    if sum(map(len, samples)) <= max(2 * dictionary_bytes, 16 * _BLOCK_BYTES):
        # Not enough data to train on, so use the samples as a raw content dictionary.
        return b"\n".join(samples)
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compression_ratios(text: Column | str, *dictionaries: bytes) -> list[Column]:
    """Return the smoothed ratio of compressed size to original size for each dictionary."""

    def create_kernel() -> Kernel:
        compressors = list(map(_create_compressor, dictionaries))

        def compute_ratios(content: bytes) -> list[float]:
            starts = range(0, len(content), _BLOCK_BYTES)
            blocks = [content[start : start + _BLOCK_BYTES] for start in starts]
            sizes = (
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors
            )
            return [
                (size + _DAMPING_BYTES / 2) / (len(content) + _DAMPING_BYTES)
                for size in sizes
            ]

        return lambda texts: pa.array(
            map(compute_ratios, as_list(texts)), pa.list_(pa.float64())
        )

    ratios = apply_kernel(
        sanitize_text(text).cast("binary"), create_kernel, "array<double>"
    )
    return [ratios[i] for i in range(len(dictionaries))]


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for `good` and `bad` text, with a logistic score calibration."""

    good: bytes
    bad: bytes
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 20_000,
        dictionary_bytes: int = 32 * 1024,
    ) -> Self:
        """Train on at most `max_examples` documents whose `label_col` is 1 (good) or 0 (bad).

        Examples are deduplicated. A quarter of the texts are held out from dictionary training for
        calibration, unless that would leave either split missing a class. If the examples do not
        cover both classes, every text gets the same score (0.5 if there are no examples).
        """
        sample = sample_labelled_examples(docs, labels, label_col, max_examples)
        examples = materialize_examples(
            sample.distinct(), "quality-examples", max_examples
        )
        training_set = calibration_set = examples
        held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
        if examples.select(held_out, "label").distinct().count() == 4:
            training_set, calibration_set = examples.filter(~held_out), examples.filter(
                held_out
            )
        good, bad = run_concurrently(
            docs.sparkSession,
            lambda: _build_dictionary(training_set.filter("label"), dictionary_bytes),
            lambda: _build_dictionary(
                training_set.filter("not label"), dictionary_bytes
            ),
        )
        return cls(
            good,
            bad,
            Calibration.fit(
                calibration_set, _compression_ratios("text", good, bad), prior=0.5
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is of good quality.

        Null and empty texts are scored with a compression ratio of 0.5 for both dictionaries.
        """
        return self.calibration.probability(
            _compression_ratios(text, self.good, self.bad)
        )
