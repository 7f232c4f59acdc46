"""Redact personal data, along with the terms from which a reader of the corpus could infer it.

Protected entities are all direct identifiers plus any phrases supplied by the caller. A term's disclosure score for an
entity is their pointwise mutual information (PMI) divided by the entity's information content, with probabilities
estimated from document frequencies: 0 if the term is independent of the entity, 1 if it fully reveals it.

The measure follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import text_or_empty
from curbcast.llm.frames import (
    broadcast_if_small,
    document_key,
    stored,
    with_struct_fields,
    join_annotations,
)
from curbcast.llm.identifiers import Span, find_identifiers
from curbcast.llm.kernels import (
    to_list_array,
    distinct_per_run,
    build_translation_table,
    hash_words,
    map_batches,
    map_chunks,
    iter_chunk_slices,
    count_unique,
)
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Span kinds other than direct identifiers: a protected phrase, and a disclosing term that is removed or generalized.
PROTECTED = "protected"
REMOVED = "removed"
GENERALIZED = "generalized"

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_TRANSLATION = build_translation_table(
    bytes(range(33)) + string.punctuation.encode() + b"\x7f"
)

# Size, in 64-bit cells, of the bit filter that tasks use to prefilter terms before the lookup join.
_BIT_FILTER_SIZE = 1 << 20

# Maximum number of terms whose document frequencies are broadcast for early pruning. Does not affect results.
_COMMON_TERMS = 1 << 20

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SANITIZED_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, sanitized string"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Protected phrases and disclosure thresholds.

    A term and an entity co-occur if they appear in the same document, at any distance. They must co-occur in at least
    `min_texts` distinct texts, so that neither chance nor exact duplicates count as evidence. A term scoring at least
    `generalize_from` is replaced by its class, and one scoring at least `remove_from` is removed.
    """

    phrases: tuple[str, ...] = ()
    min_texts: int = 3
    generalize_from: float = 0.9
    remove_from: float = 0.99

    def entities(self, text: str) -> list[Span]:
        """Return the spans of direct identifiers, then of protected phrases (whole-word, case-insensitive)."""
        phrase_matches = (
            self._phrase_pattern.finditer(text) if any(self.phrases) else ()
        )
        return [
            *find_identifiers(text),
            *(Span(PROTECTED, *match.span()) for match in phrase_matches),
        ]

    @cached_property
    def _phrase_pattern(self) -> regex.Pattern:
        longest_first = sorted(filter(None, self.phrases), key=len, reverse=True)
        return regex.compile(
            rf"(?i)(?<!\w)(?:{'|'.join(map(regex.escape, longest_first))})(?!\w)"
        )


def disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Materialize (term, disclosure): the hashed terms that reach the disclosure threshold, with their maximum score.

    Every row of `docs` counts as a document, including duplicate and empty ones. An entity that appears in every
    document has no information content, so no term discloses it.
    """
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "text_id", F.xxhash64("text")
    )
    partial_counts = map_batches(
        texts,
        lambda batches: _count_document_frequencies(batches, policy),
        "entity long, term long, text_id long, n long",
    )
    counts = stored(
        partial_counts.groupBy("entity", "term", "text_id").agg(F.sum("n").alias("n")),
        "occurrences",
    )
    has_entity = F.col("entity").isNotNull()
    has_term = F.col("term").isNotNull()
    num_docs = counts.where(~has_entity & ~has_term).agg(F.sum("n")).first()[0] or 0
    terms = counts.where(has_term & (F.col("n") >= policy.min_texts)).selectExpr(
        "term", "n as n_term"
    )
    mentions = _filter_frequent_entities(
        counts.where(has_entity).selectExpr("entity", "text_id", "n as copies"),
        num_docs,
        policy,
    )

    cooccurrences = _candidate_terms(texts, mentions, terms, policy).join(
        mentions, "text_id"
    )
    grouped_pairs = cooccurrences.where(F.col("n_term") <= F.col("ceiling")).groupBy(
        "entity", "term", "n_entity", "n_term"
    )
    pair_counts = grouped_pairs.agg(
        F.sum("copies").alias("n_both"), F.count("*").alias("texts")
    )

    information_content = F.log(num_docs / F.col("n_entity"))
    disclosure = F.try_divide(
        F.log(F.col("n_both") / F.col("n_term")) + information_content,
        information_content,
    )
    frequent_pairs = pair_counts.where(F.col("texts") >= policy.min_texts)
    max_disclosure = frequent_pairs.groupBy("term").agg(
        F.max(disclosure).alias("disclosure")
    )
    return stored(
        max_disclosure.where(F.col("disclosure") >= policy.generalize_from),
        "disclosing-terms",
    )


def sanitize(
    docs: DataFrame,
    disclosure_scores: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add `spans`, every redacted span in the full text, and `sanitized`, the redacted text.

    Spans are ordered by kind (email, ip, card, phone, protected, removed, generalized) and then by start. An entity
    becomes its kind in brackets, and a generalized term `[number]`, `[code]`, `[name]` or `[word]`. Disclosing terms
    are redacted in every document, even if the entity is absent. Null text yields no spans and an empty string.
    """
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(disclosure_scores)
    )

    def prefilter_terms(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, _TERM_TRANSLATION)
        cells = bit_filter.value[(words.hashes >> 6).view(np.int64) % _BIT_FILTER_SIZE]
        hits = np.flatnonzero(cells >> (words.hashes & 63) & 1)
        terms, text_indices = distinct_per_run(
            words.hashes[hits], np.diff(np.searchsorted(hits, words.bounds))
        )
        return to_list_array(
            terms.view(np.int64), np.bincount(text_indices, minlength=len(texts))
        )

    def redact_chunk(texts: pa.Array, annotations: pa.Array) -> pa.Array:
        rows = [
            _redact_text(text, term_scores, policy)
            for text, term_scores in zip(texts.to_pylist(), annotations.to_pylist())
        ]
        return pa.array(
            rows,
            pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("sanitized", pa.string())]),
        )

    candidate_term = F.explode(
        map_chunks(prefilter_terms, "array<long>", text_or_empty())
    )
    keyed_docs = docs.select(document_key().alias("document"), "text")
    matched_terms = keyed_docs.select("document", candidate_term.alias("term")).join(
        disclosure_scores, "term"
    )
    doc_annotations = matched_terms.groupBy("document").agg(
        F.collect_set(F.struct("term", "disclosure")).alias("terms")
    )
    annotated_docs, annotation_col = join_annotations(
        docs,
        broadcast_if_small(
            stored(doc_annotations, "disclosures"), 1 + 2 * F.size("terms")
        ),
    )
    return with_struct_fields(
        annotated_docs,
        map_chunks(
            redact_chunk, _SANITIZED_SCHEMA, text_or_empty(), F.col(annotation_col)
        ),
    ).drop(annotation_col)


def _extract_non_entity_terms(
    text: str, entities: list[Span]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes and the start and end offsets, in code points, of terms that do not overlap an entity."""
    words = hash_words(pa.array([text]), _TERM_TRANSLATION)
    continuation_offsets = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
    )
    starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (words.starts, words.ends)
    )
    keep_mask = np.ones(len(starts), bool)
    for entity in entities:
        keep_mask[
            np.searchsorted(ends, entity.start, "right") : np.searchsorted(
                starts, entity.end
            )
        ] = False
    return words.hashes.view(np.int64)[keep_mask], starts[keep_mask], ends[keep_mask]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], policy: DisclosurePolicy
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts for each chunk: in total, per term, and per (entity, text_id)."""
    column_names = ["entity", "term", "text_id", "n"]
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], 1 << 22):
            texts, text_ids = batch["text"][chunk], batch["text_id"][chunk].to_pylist()
            counts, terms, has_no_entities = (
                Counter({(None, None, None): len(texts)}),
                [],
                np.ones(len(texts), bool),
            )
            for row, text in enumerate(texts.to_pylist()):
                if entities := policy.entities(text):
                    counts.update(
                        {
                            (_entity_hash(text, span), None, text_ids[row])
                            for span in entities
                        }
                    )
                    terms.append(
                        count_unique(_extract_non_entity_terms(text, entities)[0])[0]
                    )
                    has_no_entities[row] = False
            yield pa.record_batch(
                [
                    pa.array(column, pa.int64())
                    for column in (*zip(*counts), counts.values())
                ],
                column_names,
            )

            words = hash_words(texts.filter(has_no_entities), _TERM_TRANSLATION)
            terms.append(distinct_per_run(words.hashes.view(np.int64), words.counts)[0])
            unique_terms, doc_freqs = count_unique(np.concatenate(terms))
            nulls = pa.nulls(len(unique_terms), pa.int64())
            yield pa.record_batch([nulls, unique_terms, nulls, doc_freqs], column_names)


def _entity_hash(text: str, span: Span) -> int:
    return xxhash.xxh3_64_intdigest(text[span.start : span.end].lower().encode()) >> 1


def _filter_frequent_entities(
    mentions: DataFrame, num_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Materialize the mentions (entity, text_id, copies) of entities in enough texts, with `n_entity` and `ceiling`.

    A term whose document frequency exceeds `ceiling` cannot reach the threshold, even if it appears in every document
    that mentions the entity. Entities that occur in exactly the same texts have identical scores, so only one
    representative is kept: a list of addresses costs no more than a single address.
    """
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        F.count("*").alias("texts"),
        F.bit_xor("text_id").alias("holders"),
    )
    frequent_entities = entity_stats.where(
        (F.col("texts") >= policy.min_texts) & (F.col("n_entity") < num_docs)
    )
    entities = frequent_entities.groupBy("holders", "texts", "n_entity").agg(
        F.min("entity").alias("entity")
    )
    max_doc_freq = F.ceil(
        F.col("n_entity")
        * F.pow(num_docs / F.col("n_entity"), 1 - policy.generalize_from)
    )
    entities = stored(
        entities.select("entity", "n_entity", max_doc_freq.alias("ceiling")), "entities"
    )
    return stored(mentions.join(entities, "entity"), "mentions")


def _candidate_terms(
    texts: DataFrame, mentions: DataFrame, terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return one (term, text_id, n_term) row per potentially disclosing term in each distinct text of `mentions`.

    Terms with a high document frequency are pruned map-side, before the shuffle.
    """
    num_postings = terms.agg(F.sum("n_term")).first()[0] or 0
    common_terms = terms.where(
        F.col("n_term") >= num_postings / _COMMON_TERMS
    ).toArrow()
    # Terms missing from the lookup get index -1, which reads the appended zero.
    freq_lookup = common_terms["term"].to_numpy(), np.append(
        common_terms["n_term"].to_numpy(), 0
    )
    freq_broadcast = texts.sparkSession.sparkContext.broadcast(freq_lookup)

    def prune_common_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_index = pd.Index(freq_broadcast.value[0])
        doc_freqs = freq_broadcast.value[1]
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                candidates = []
                for text, max_doc_freq in zip(
                    batch["text"][chunk].to_pylist(),
                    batch["ceiling"][chunk].to_pylist(),
                ):
                    hashes, _ = count_unique(
                        _extract_non_entity_terms(text, policy.entities(text))[0]
                    )
                    candidates.append(
                        hashes[
                            doc_freqs[term_index.get_indexer(hashes)] <= max_doc_freq
                        ]
                    )
                term_lists = to_list_array(
                    np.concatenate(candidates), np.array(list(map(len, candidates)))
                )
                yield pa.record_batch(
                    {"text_id": batch["text_id"][chunk], "terms": term_lists}
                )

    max_doc_freqs = stored(
        mentions.groupBy("text_id").agg(F.max("ceiling").alias("ceiling")), "ceilings"
    )
    texts_with_mentions = texts.join(broadcast_if_small(max_doc_freqs, 2), "text_id")
    candidates_by_text = map_batches(
        texts_with_mentions, prune_common_terms, "text_id long, terms array<long>"
    )
    text_terms = stored(
        candidates_by_text.select(
            "text_id", F.explode("terms").alias("term")
        ).distinct(),
        "text-terms",
    )
    return text_terms.join(terms, "term")


def _build_bit_filter(disclosure_scores: DataFrame) -> np.ndarray:
    """Set one bit per disclosing term. A false positive only costs a lookup, so any number of terms is supported."""
    cell = F.shiftrightunsigned("term", 6) % _BIT_FILTER_SIZE
    bit = F.expr("shiftleft(1L, int(term & 63))")
    cell_masks = (
        disclosure_scores.groupBy(cell.alias("cell"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(_BIT_FILTER_SIZE, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _redact_text(
    text: str, term_scores: list[dict] | None, policy: DisclosurePolicy
) -> tuple[list[Span], str]:
    spans = policy.entities(text)
    if term_scores:
        hashes, starts, ends = _extract_non_entity_terms(text, spans)
        for kind in (REMOVED, GENERALIZED):
            terms = [
                item["term"]
                for item in term_scores
                if (item["disclosure"] >= policy.remove_from) == (kind == REMOVED)
            ]
            hits = np.isin(hashes, np.array(terms, np.int64))
            spans += [
                Span(kind, start, end)
                for start, end in zip(starts[hits].tolist(), ends[hits].tolist())
            ]
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                _get_placeholder(span.kind, text[span.start : span.end]),
            ]
        cursor = max(cursor, span.end)
    return spans, "".join([*parts, text[cursor:]])


def _get_placeholder(kind: str, hidden: str) -> str:
    if kind != GENERALIZED:
        return "" if kind == REMOVED else f"[{kind}]"
    if any(map(str.isdigit, hidden)):
        return "[number]" if hidden.isdigit() else "[code]"
    return "[name]" if hidden[0].isupper() else "[word]"
