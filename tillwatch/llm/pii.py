"""Detect PII with validated regex matches and a conditional random field over word shapes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import map_text_batches
from tillwatch.llm.crf import LinearChainCRF
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.model_files import load_model, save_model
from tillwatch.llm.shapes import Tokens
from tillwatch.llm.spans import SPANS_TYPE, Span, sort_and_deduplicate_spans

VIA_MODEL = "model"

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_BOUNDARY_FEATURES = ("edge",) * 4


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to its regex and match validator. (*SKIP) only prevents a failed match from
# being retried within the same run of characters, which would take quadratic time.
PII_RULES: Mapping[str, tuple[str, Callable[[str], bool]]] = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger that assigns BIO labels to tokens for the entity types in ``kinds``.

    A token's ``features`` are the word shapes and cue words of the token and its two neighbours on
    each side. Raw words are never used as features, so the model contains no PII.
    """

    kinds: tuple[str, ...]
    features: Mapping[tuple, int]
    chain: LinearChainCRF

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted PII spans for each text."""
        tokens = Tokens(texts)
        type_features = _index_type_features(
            tokens, lambda feature: self.features.get(feature, 0)
        )
        scores = sum(
            self.chain.scores(features).take(types, axis=0)
            for features, types in zip(type_features, _neighbour_types(tokens))
        )
        labels = self.chain.decode(scores, tokens.lengths)

        spans, previous = [[] for _ in texts], None
        entity_tokens = np.flatnonzero(labels)
        for token_idx, text_idx in zip(
            entity_tokens.tolist(), tokens.joined.owners(tokens.starts[entity_tokens])
        ):
            kind_idx, is_continuation = divmod(labels[token_idx] - 1, 2)
            offset = tokens.joined.starts[text_idx]
            start = int(tokens.starts[token_idx] - offset)
            end = int(tokens.ends[token_idx] - offset)
            if is_continuation and previous == (token_idx - 1, text_idx, kind_idx):
                start = spans[text_idx].pop().start
            spans[text_idx].append(Span(self.kinds[kind_idx], start, end, VIA_MODEL))
            previous = token_idx, text_idx, kind_idx
        return spans

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to the directory ``path``, archiving any existing model next to it."""
        payload = {"kinds": self.kinds, "features": list(self.features.items())}
        save_model(spark, path, "pii", payload | {"chain": asdict(self.chain)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiTagger:
        payload = load_model(spark, path, "pii")
        features = {
            tuple(feature): feature_id for feature, feature_id in payload["features"]
        }
        weights = {
            name: np.array(rows, np.float32) for name, rows in payload["chain"].items()
        }
        return cls(tuple(payload["kinds"]), features, LinearChainCRF(**weights))


def train_pii_tagger(labelled: DataFrame, max_examples: int = 5000) -> PiiTagger:
    """Train a tagger on a deterministic sample of at most ``max_examples`` short labelled texts.

    ``labelled`` needs ``text`` and ``spans`` columns. Each span has a ``kind`` and code point
    offsets ``start`` and ``end``. Null texts are treated as empty, spans containing a null are
    ignored, and the later span takes precedence where spans overlap. A tagger trained without any
    spans detects nothing.
    """
    examples = labelled.select(text_or_empty().alias("text"), "spans")
    rows = examples.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    tokens = Tokens([row.text for row in rows] or [""])
    spans = [
        (span.kind, offset + span.start, offset + min(span.end, len(row.text)))
        for row, offset in zip(rows, tokens.joined.starts)
        for span in row.spans or []
        if span and None not in (span.kind, span.start, span.end)
    ]
    kinds = tuple(dict.fromkeys([*PII_RULES, *sorted(kind for kind, _, _ in spans)]))
    labels = np.zeros(len(tokens.types), np.intp)
    for kind, start, end in spans:
        span_labels = labels[
            tokens.ends.searchsorted(start + 1) : tokens.starts.searchsorted(end)
        ]
        span_labels[:1], span_labels[1:] = (
            2 * kinds.index(kind) + 1,
            2 * kinds.index(kind) + 2,
        )

    feature_ids = defaultdict(lambda: len(feature_ids) + 1)
    type_features = _index_type_features(tokens, feature_ids.__getitem__)
    features = np.vstack(
        [
            lookup[:, types]
            for lookup, types in zip(type_features, _neighbour_types(tokens))
        ]
    )
    shape = len(feature_ids) + 1, 2 * len(kinds) + 1
    return PiiTagger(
        kinds,
        dict(feature_ids),
        LinearChainCRF.fit(features, labels, tokens.lengths, shape),
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``pii`` column with the PII spans in each document's full ``text``, without a shuffle.

    Each span has a ``kind``, code point offsets ``start`` and ``end``, and ``via``: "pattern" for
    ``PII_RULES`` matches, or "model" for ``tagger`` predictions not fully covered by those matches.
    Spans with the same start are ordered as in ``tagger.kinds``. Null or empty texts have no spans.
    Rows are processed independently, so ids may be null or duplicated. Empty input produces empty
    output. An existing ``pii`` column is replaced; other columns are preserved.
    """

    def scan_batch(texts: list[str]) -> list[list[Span]]:
        predictions = zip(texts, tagger.tag(texts))
        return [
            sort_and_deduplicate_spans(
                _merge_pattern_matches(text, model_spans), tagger.kinds
            )
            for text, model_spans in predictions
        ]

    return docs.withColumn("pii", map_text_batches(scan_batch, SPANS_TYPE))


def _merge_pattern_matches(text: str, model_spans: list[Span]) -> Iterator[Span]:
    covered = np.zeros(len(text), bool)
    for kind, (pattern, is_valid) in PII_RULES.items():
        if kind == "email" and "@" not in text:
            continue
        for match in regex.finditer(pattern, text):
            if is_valid(match[0]):
                covered[match.start() : match.end()] = True
                yield Span(kind, *match.span())
    yield from (
        span for span in model_spans if not covered[span.start : span.end].all()
    )


def _index_type_features(
    tokens: Tokens, get_feature_id: Callable[[tuple], int]
) -> np.ndarray:
    """Return feature ids by context offset, attribute and token type (text boundary type last)."""
    by_attribute = list(enumerate(zip(*tokens.traits, _BOUNDARY_FEATURES)))
    return np.array(
        [
            [
                [get_feature_id((offset, attribute, value)) for value in values]
                for attribute, values in by_attribute
            ]
            for offset in _CONTEXT_OFFSETS
        ]
    )


def _neighbour_types(tokens: Tokens) -> Iterator[np.ndarray]:
    """For each context offset, yield the type of every token's neighbour at that offset."""
    padding = max(_CONTEXT_OFFSETS)
    text_indices = np.repeat(np.arange(len(tokens.lengths)), tokens.lengths)
    positions = np.arange(len(text_indices)) + padding * (text_indices + 1)
    padded_types = np.full(
        len(text_indices) + padding * (len(tokens.lengths) + 1), len(tokens.traits)
    )
    padded_types[positions] = tokens.types
    return (padded_types[positions + offset] for offset in _CONTEXT_OFFSETS)
