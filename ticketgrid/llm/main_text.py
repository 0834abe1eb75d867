"""Extract a page's main text as its maximum-scoring token span (Pasternack and Roth, 2009).

Words score positively and tags negatively, so the best span is mostly prose with little markup.
Words in menus, adverts and other boilerplate are also penalized, so long notices aren't selected.
The weights are log-odds of being content, learned from labelled pages per tag and page zone.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, product
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.html_tokens import (
    INLINE_TAGS,
    LAYOUT_TAGS,
    OTHER_TAG,
    PROSE_TAGS,
    TEXT_TOKEN,
    TokenContext,
    Token,
    tokenize,
)
from ticketgrid.llm.kernels import apply_kernel, map_slices, sanitize_text
from ticketgrid.llm.pieces import as_list
from ticketgrid.llm.tables import bounded_sample

# Prior weights per page zone for a word, a layout tag and any other tag, which training on
# labelled pages then adjusts. Pages with an article landmark use "article" and "beside";
# pages without one use "open" and "link".
_PRIORS = {
    "article": (1.0, -0.05, -0.05),
    "beside": (-1.0, -4.0, -1.0),
    "open": (1.0, -4.0, -0.2),
    "link": (-0.5, -4.0, -0.5),
    "furniture": (-1.0, -4.0, -1.0),
}
# Boilerplate inside the article has zero weight, so that it can't split the article in two.
_INSET_ZONE = "inset"
_READABLE_ZONES = frozenset({"article", "open", "link"})
_PRIOR_TOKENS = 20
# A landmark with less than this fraction of the page's prose is a teaser, not the article.
_MIN_LANDMARK_SHARE = 0.1


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Auto-label pages that have exactly one ``article`` element, treating it as the content.

    Returns ``html``, with ``content_start`` and ``content_end`` as zero-based code point offsets.
    """
    start_regex = F.lit(r"(?i)<article[\s>]")
    end_regex = F.lit(r"(?i)</article\s*>")
    article_pages = pages.select("html").filter(
        F.regexp_count("html", start_regex) == 1
    )
    return article_pages.select(
        "html",
        F.regexp_instr("html", start_regex, 0).alias("content_start"),
        (F.regexp_instr("html", end_regex, 0) - 1).alias("content_end"),
    ).filter("content_end >= content_start")


def _select_article_landmark(tokens: Sequence[Token]) -> int:
    """Return the most specific landmark containing enough of the page's prose, or 0 if none."""
    word_counts = [0, 0, 0]
    for token in tokens:
        if token.name == TEXT_TOKEN and not (token.place.furniture or token.place.link):
            word_counts[token.place.landmark] += token.size
    min_words = max(_MIN_LANDMARK_SHARE * sum(word_counts), 1)
    return next(
        (landmark for landmark in (2, 1) if sum(word_counts[landmark:]) >= min_words), 0
    )


def _classify_zone(context: TokenContext, landmark: int) -> str:
    if landmark and context.landmark >= landmark:
        return _INSET_ZONE if context.furniture else "article"
    if context.furniture:
        return "furniture"
    if landmark:
        return "beside"
    return "link" if context.link else "open"


def _count_tokens_by_zone(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the tokens inside and outside the labelled content, by zone and token name."""
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for pages in batches:
        for html, start, end in zip(*map(as_list, pages.columns)):
            tokens = tokenize(html)
            # Also count with the landmark ignored, to train the weights for pages that have none.
            landmarks = (0, _select_article_landmark(tokens))
            for token in tokens:
                for zone in {
                    _classify_zone(token.place, landmark) for landmark in landmarks
                }:
                    counts[start <= token.offset < end][zone, token.name] += token.size
    if keys := list(counts[True] + counts[False]):
        count_columns = [
            [counts[inside][key] for key in keys] for inside in (True, False)
        ]
        yield pa.record_batch(
            [*zip(*keys), *count_columns], ["zone", "name", "inside", "outside"]
        )


def _compute_weight(zone: str, name: str, n_inside: int, n_outside: int) -> float:
    if zone == _INSET_ZONE:
        return 0.0
    word, layout, other = _PRIORS[zone]
    prior = word if name == TEXT_TOKEN else layout if name in LAYOUT_TAGS else other
    pseudo_count = _PRIOR_TOKENS / (1 + math.exp(-prior))
    log_odds = math.log(
        (n_inside + pseudo_count) / (n_outside + _PRIOR_TOKENS - pseudo_count)
    )
    # Clamp so that a word of prose is always positive (at most 1) and a tag is always negative.
    lower, upper = (
        (-8.0, -0.02) if name != TEXT_TOKEN else (0.5 if word > 0 else -1.0, 1.0)
    )
    return min(max(log_odds, lower), upper)


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first slice with the largest positive sum, in one pass. It may be empty."""
    best = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best_total:
            best, best_total = slice(start, end), total
    return best


@dataclass(frozen=True)
class ContentModel:
    """A content extraction model with word and tag `weights`, keyed by zone and token name."""

    weights: Mapping[tuple[str, str], float]

    @classmethod
    def fit(cls, labelled: DataFrame, max_pages: int = 5000) -> Self:
        """Fit on at most `max_pages` rows with the schema returned by `label_by_markup`.

        Rows containing nulls are dropped. Unobserved zone and token pairs keep their prior weight.
        """
        columns = sanitize_text("html").alias("html"), "content_start", "content_end"
        valid = labelled.dropna(subset=["html", "content_start", "content_end"]).select(
            *columns
        )
        sample = bounded_sample(valid, "html", max_pages)
        sample = sample.repartition(
            labelled.sparkSession.sparkContext.defaultParallelism
        )
        schema = "zone string, name string, inside long, outside long"
        partial_counts = map_slices(sample, _count_tokens_by_zone, schema, text="html")
        rows = partial_counts.groupBy("zone", "name").sum("inside", "outside").collect()
        token_counts = {(zone, name): counts for zone, name, *counts in rows}
        keys = product(
            [*_PRIORS, _INSET_ZONE],
            [TEXT_TOKEN, OTHER_TAG, *INLINE_TAGS, *PROSE_TAGS, *LAYOUT_TAGS],
        )
        return cls(
            {key: _compute_weight(*key, *token_counts.get(key, (0, 0))) for key in keys}
        )

    def _main_text(self, html: str) -> str:
        tokens = tokenize(html)
        landmark = _select_article_landmark(tokens)
        zones = [_classify_zone(token.place, landmark) for token in tokens]
        span = tokens[
            find_max_subarray(
                [t.size * self.weights[z, t.name] for t, z in zip(tokens, zones)]
            )
        ]
        blocks = range(span[0].block, span[-1].block + 1) if span else ()
        content = (
            t
            for t, z in zip(tokens, zones)
            if t.text and t.block in blocks and z in _READABLE_ZONES
        )
        texts = (
            "".join(t.text for t in block)
            for _, block in groupby(content, lambda t: t.block)
        )
        return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))

    def main_text(self, html: Column | str) -> Column:
        """Extract the best span without boilerplate, one block per line, normalizing whitespace.

        Partially covered blocks are included in full, and ties go to the first span. Accepts
        malformed or truncated markup. Returns an empty string if the page is null or has no content.
        """

        def kernel(pages: pa.Array) -> pa.Array:
            return pa.array(map(self._main_text, as_list(pages)), pa.string())

        return apply_kernel(sanitize_text(html), lambda: kernel, "string")
