"""Corpus-wide passage deduplication using sliding windows of sentences."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import get_parent_indices
from tillroll.llm.corpus import materialize_with_shuffle_cleanup
from tillroll.llm.expressions import null_to_empty
from tillroll.llm.spans import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    replace_spans,
    with_spans,
)
from tillroll.operators.arrays import Batches, in_steps
from tillroll.operators.joins import lookup_join
from tillroll.workspace import release_materialized

# A sentence ends at a newline, or at terminal punctuation followed by whitespace. It includes that whitespace.
SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:["'”’»)\]]*\s+|(?<=[。！？\n]))"""
)
WORD_PATTERN = re.compile(r"\S+")


class _SentenceIndex:
    """A text's lowercased ``words``. Sentence i starts at character ``edges[i]`` and at word ``n_before[i]``."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.edges = [
            0,
            *(
                match.end()
                for match in SENTENCE_END_PATTERN.finditer(
                    text, len(text) - len(text.lstrip())
                )
            ),
        ]
        if self.edges[-1] < len(text):
            self.edges.append(len(text))
        sentence_words = [
            text[start:end].lower().split() for start, end in pairwise(self.edges)
        ]
        self.words = list(chain.from_iterable(sentence_words))
        self.n_before = [0, *accumulate(map(len, sentence_words))]
        self._word_starts = {len(sentence_words): [len(text)]}

    def digest(self, start_word: int, stop_word: int) -> bytes:
        return xxhash.xxh3_128_digest(
            " ".join(self.words[start_word:stop_word]).encode()
        )

    def start_of(self, word_index: int) -> int:
        """Return the character offset of a word, or the text length for the index after the last word."""
        sentence_index = bisect_right(self.n_before, word_index) - 1
        if sentence_index not in self._word_starts:
            matches = WORD_PATTERN.finditer(
                self.text, self.edges[sentence_index], self.edges[sentence_index + 1]
            )
            self._word_starts[sentence_index] = [match.start() for match in matches]
        return self._word_starts[sentence_index][
            word_index - self.n_before[sentence_index]
        ]


@dataclass(frozen=True)
class SpanRule:
    """Defines the spans of a text that are hashed for deduplication.

    The span starting at a sentence is the shortest window with at least ``n_sentences`` and ``min_words``. The word
    minimum is needed because short sentences repeat by chance. Long ones do not, so a window with ``enough_words``
    is a span even if it has fewer sentences.

    The shortest such window ending at a sentence is also a span. Any sufficiently long sequence of sentences is
    therefore fully covered by the spans inside it, and a duplicate of it is removed through its last sentence.

    Where sentences are so long that ``passage_words`` consecutive words contain no such span, a run of ``run_words``
    words is used as a fallback. The run is chosen from the passage's content alone, so a duplicate passage of that
    length is detected at any position, even without punctuation.
    """

    n_sentences: int = 3
    min_words: int = 18
    enough_words: int = 22
    passage_words: int = 51
    run_words: int = 40

    def __post_init__(self) -> None:
        if not 0 < self.run_words <= self.passage_words:
            raise ValueError(
                "A run needs at least one word, and must fit into a passage."
            )

    def spans_of(self, text: str) -> Iterator[tuple[bytes, int, int]]:
        """Yield the 16-byte digest, start and end of every span. Case and whitespace are normalized for hashing."""
        sentences = _SentenceIndex(text)
        char_offsets = sentences.edges
        word_offsets = sentences.n_before
        stops = list(self._stops(word_offsets))
        bounds = [*enumerate(stops), *self._closing_spans(stops, len(word_offsets))]
        for start, stop in bounds:
            yield sentences.digest(
                word_offsets[start], word_offsets[stop]
            ), char_offsets[start], char_offsets[stop]
        emitted_starts = {
            word_offsets[i]
            for i, stop in bounds
            if word_offsets[stop] - word_offsets[i] == self.run_words
        }
        run_ends: dict[bytes, int] = {}
        for start in sorted(set(self._run_starts(sentences, stops)) - emitted_starts):
            stop = start + self.run_words
            digest = sentences.digest(start, stop)
            # Skip overlapping identical runs; otherwise one word repeated many times would emit a run per occurrence.
            if start >= run_ends.get(digest, 0):
                run_ends[digest] = stop
                yield digest, sentences.start_of(start), sentences.start_of(stop)

    def _stops(self, word_offsets: list[int]) -> Iterator[int]:
        """For each sentence that starts a span, yield the index of the first sentence after that span."""
        stop = 0
        for start in range(len(word_offsets) - 1):
            while not self._is_span(
                stop - start, word_offsets[stop] - word_offsets[start]
            ):
                stop += 1
                if stop == len(word_offsets):
                    return
            yield stop

    @staticmethod
    def _closing_spans(
        stops: list[int], n_boundaries: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the start and stop sentence indices of the shortest span ending at each boundary not in ``stops``."""
        for start, (stop, next_stop) in enumerate(pairwise([*stops, n_boundaries])):
            for later_stop in range(stop + 1, next_stop):
                yield start, later_stop

    def _run_starts(self, sentences: _SentenceIndex, stops: list[int]) -> Iterator[int]:
        """Yield a run start for each passage that contains no span: the rightmost minimum word, as in winnowing."""
        words = sentences.words
        word_offsets = sentences.n_before
        max_shift = self.passage_words - self.run_words
        for next_sentence, (start_word, stop_word) in enumerate(
            pairwise(word_offsets), 1
        ):
            min_index = -1
            next_span_end = word_offsets[
                stops[next_sentence] if next_sentence < len(stops) else -1
            ]
            for passage_start in range(
                start_word, min(stop_word, next_span_end - self.passage_words + 1)
            ):
                if min_index < passage_start:
                    min_index = min(
                        range(passage_start + max_shift, passage_start - 1, -1),
                        key=words.__getitem__,
                    )
                elif words[passage_start + max_shift] <= words[min_index]:
                    min_index = passage_start + max_shift
                yield min_index

    def _is_span(self, n_sentences: int, n_words: int) -> bool:
        return n_words >= self.enough_words or (
            n_sentences >= self.n_sentences and n_words >= self.min_words
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from each ``text`` the spans that occurred earlier, and add ``n_removed_chars``. All rows are kept.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position within the document.
    Rows with the same id and text count as one document and get the same result. Null texts stay null, and texts
    that are too short for a span are unchanged.
    """
    spans = materialize_with_shuffle_cleanup(_hash_spans(docs, rule))
    digest_cols = ["digest_high", "digest_low"]
    location = F.struct("document", "start")
    digest_stats = spans.groupBy(digest_cols).agg(
        F.min(location).alias("first"), F.count("*").alias("n_places")
    )
    duplicate_digests = materialize_with_shuffle_cleanup(
        digest_stats.filter("n_places > 1").drop("n_places")
    )
    duplicate_spans = lookup_join(spans, duplicate_digests, digest_cols).filter(
        location != F.col("first")
    )
    annotated = with_spans(
        docs,
        materialize_with_shuffle_cleanup(
            duplicate_spans.select("document", "start", "end")
        ),
    )
    release_materialized(spans, duplicate_digests)

    deduped_text = replace_spans(F.col("row.text"), F.col("spans"), "")
    n_removed = F.coalesce(F.length("row.text") - F.length("kept"), F.lit(0)).cast(
        "bigint"
    )
    result = (
        F.col("row")
        .withField("text", F.col("kept"))
        .withField("n_removed_chars", n_removed)
    )
    return (
        annotated.select("row", deduped_text.alias("kept"))
        .select(result.alias("row"))
        .select("row.*")
    )


def _hash_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per span, with its ``document``, the two halves of its digest, ``start`` and ``end``."""

    def hash_spans(batches: Batches) -> Batches:
        for batch in in_steps(batches, 512):
            span_lists = [
                list(rule.spans_of(text)) for text in batch["text"].to_pylist()
            ]
            if any(span_lists):
                digests, starts, ends = zip(
                    *(span for spans in span_lists for span in spans)
                )
                high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                documents = batch["document"].take(
                    get_parent_indices(np.array([len(spans) for spans in span_lists]))
                )
                columns = [
                    documents,
                    high,
                    low,
                    pa.array(starts, pa.int32()),
                    pa.array(ends, pa.int32()),
                ]
                yield pa.record_batch(
                    columns, ["document", "digest_high", "digest_low", "start", "end"]
                )

    texts = docs.select(document_key(), null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        hash_spans,
        f"{DOCUMENT_KEY_SCHEMA}, digest_high long, digest_low long, start int, end int",
    )
