"""PII detection using rules and context patterns bootstrapped from the rule matches.

Matches of the strict rules are the *seeds*. Seeds and all other identifier-like strings are the *instances* in a
bipartite graph whose other nodes are *patterns*, the words around them. Each pass scores every pattern by the fraction
of its instances known to be of a given kind, then propagates the scores of high-confidence patterns to instances with a
compatible format. Those instances in turn support further patterns. For example, "call me at +1 202 555 0100" is
evidence that the number in "call me at 555-0199" is also a phone number.

There are far fewer high-confidence patterns than spans, so the patterns are broadcast to annotate or redact texts. If
they exceed the broadcast limit, the spans are joined back to the texts instead, with the same result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from hailgrid.llm.pii_rules import (
    KINDS,
    find_candidate_ranges,
    extract_context_patterns,
    possible_kinds,
    find_seed_spans,
)
from hailgrid.llm.plumbing import (
    DOCUMENT_KEY,
    BroadcastModel,
    join_on_document_key,
    document_key,
    materialize_results,
    with_text_columns,
)
from hailgrid.operators.skew import LookupTable, join_lookup
from hailgrid.schemas import BOOLEAN, INT, STRING, make_schema
from hailgrid.workspace import materialize_as_table

_SPANS_TYPE = ArrayType(make_schema(start=INT, end=INT, kind=STRING, by_rule=BOOLEAN))
_STRING_ARRAY_TYPE = ArrayType(STRING)
_MENTION_SCHEMA = make_schema(
    start=INT,
    end=INT,
    instance=STRING,
    by_rule=BOOLEAN,
    kinds=_STRING_ARRAY_TYPE,
    patterns=_STRING_ARRAY_TYPE,
)
_MAX_BROADCAST_PATTERNS = 200_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring parameters for pattern bootstrapping.

    A pattern's score for a kind is the total confidence of its distinct instances, divided by their count plus the
    smoothing term ``doubt``. With the defaults, reaching ``min_score`` takes seven seeds. Seeds of other kinds are
    ignored. A seed has confidence 1. Any other instance has ``decay`` times the score of its best high-confidence
    pattern, which limits semantic drift over long chains of inference.
    """

    passes: int = 3
    min_score: float = 0.7
    doubt: float = 3.0
    decay: float = 0.9


def _extract_mentions(text: str) -> Iterator[tuple]:
    seeds = find_seed_spans(text)
    for start, end, kind in seeds:
        yield start, end, text[start:end], True, [kind], extract_context_patterns(
            text, start, end
        )
    for start, end in find_candidate_ranges(text, seeds):
        yield start, end, text[start:end], False, possible_kinds(
            text[start:end]
        ), extract_context_patterns(text, start, end)


def _extract_spans(text: str, scores: dict[tuple[str, str], float]) -> list[tuple]:
    """Return the seeds, plus candidates matching a pattern in ``scores``, labeled with their top-scoring kind."""
    spans = []
    for start, end, _, by_rule, kinds, patterns in _extract_mentions(text):
        scored_kinds = [
            (scores[pattern, kind], kind)
            for kind in kinds
            for pattern in patterns
            if (pattern, kind) in scores
        ]
        if by_rule or scored_kinds:
            spans.append(
                (start, end, kinds[0] if by_rule else max(scored_kinds)[1], by_rule)
            )
    return sorted(spans, key=lambda span: span[0])


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if it has no digit or "@" and so cannot contain an identifier."""
    rows = zip(
        texts, pc.match_substring_regex(texts, "[0-9@]").to_pylist(), strict=True
    )
    return (text.as_py() if may_contain_pii else None for text, may_contain_pii in rows)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``mentions`` (seeds and candidates) as a table. Instances are stored only as hashes."""

    def extract_batch_mentions(texts: pa.Array) -> list[list]:
        return [
            [text and list(_extract_mentions(text)) for text in _prefilter_texts(texts)]
        ]

    def hash_instance(mention: Column) -> Column:
        return mention.withField(
            "instance",
            xxhash64(mention["instance"], mention["by_rule"], mention["kinds"]),
        )

    keyed_docs = docs.select("doc_id", *document_key(), "text")
    doc_mentions = with_text_columns(
        keyed_docs,
        extract_batch_mentions,
        make_schema(mentions=ArrayType(_MENTION_SCHEMA)),
    )
    return materialize_results(
        doc_mentions.withColumn("mentions", transform("mentions", hash_instance)).drop(
            "text"
        )
    )


def learn_patterns(
    matches: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Learn high-confidence patterns (``pattern``, ``kind``, ``score``) from the output of ``find_mentions``.

    Duplicate mentions count as a single edge in the graph.
    """
    mentions = matches.select(inline("mentions"))
    edges = mentions.select(
        "instance", "by_rule", "kinds", explode("patterns").alias("pattern")
    ).distinct()
    edges = materialize_as_table(edges)
    # Prune patterns with too few instances to ever reach min_score, which is most of them.
    counts = edges.groupBy("pattern").agg(
        count("*").alias("size"), count_if(~col("by_rule")).alias("candidates")
    )
    counts = counts.where(
        col("size") / (col("size") + config.doubt) >= config.min_score
    ).drop("size")
    edges = (
        join_lookup(edges, counts, ["pattern"], "inner")
        .withColumn("kind", explode("kinds"))
        .drop("kinds")
    )
    edges = materialize_as_table(edges)

    def select_confident_patterns(
        scored_edges: DataFrame, confidence: Column
    ) -> DataFrame:
        # Decimal sums are order-independent, so the comparison is deterministic for scores right at the threshold.
        total_confidence = F.sum(
            when(col("by_rule"), 1).otherwise(confidence).cast("decimal(10, 9)")
        )
        score = total_confidence / (
            count_if("by_rule") + F.max("candidates") + config.doubt
        )
        scores = scored_edges.groupBy("pattern", "kind").agg(score.alias("score"))
        return scores.where(col("score") >= config.min_score)

    patterns = LookupTable(
        select_confident_patterns(edges, lit(0.0)), ["pattern", "kind"]
    )
    for _ in range(config.passes - 1):
        matches = patterns.join(edges.where("NOT by_rule"), "inner").groupBy(
            "instance", "kind"
        )
        instances = LookupTable(
            matches.agg((config.decay * F.max("score")).alias("confidence")),
            ["instance", "kind"],
        )
        if not instances.row_count:
            break
        patterns = LookupTable(
            select_confident_patterns(instances.join(edges), col("confidence")),
            ["pattern", "kind"],
        )
    return patterns.rows


def _spans_by_document(doc_mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    mentions = doc_mentions.select(*DOCUMENT_KEY, inline("mentions"))
    span_key = (*DOCUMENT_KEY, "start", "end")
    mention_kinds = mentions.withColumn("kind", explode("kinds"))
    candidates = mention_kinds.where("NOT by_rule").withColumn(
        "pattern", explode("patterns")
    )
    scored = join_lookup(candidates, patterns, ["pattern", "kind"], "inner")
    inferred = scored.groupBy(*span_key, "by_rule").agg(
        F.max(struct("score", "kind"))["kind"].alias("kind")
    )
    spans = inferred.unionByName(
        mention_kinds.where("by_rule").select(*inferred.columns)
    )

    sort_key = struct("start", array_position(lit(list(KINDS)), col("kind")))
    sorted_spans = sort_array(
        collect_set(
            struct(sort_key, struct(*_SPANS_TYPE.elementType.names).alias("span"))
        )
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans["span"].alias("spans"))


def _apply_to_spans(
    docs: DataFrame, config: BootstrapConfig, func: Callable, return_type: DataType
) -> DataFrame:
    """Return each row as the struct ``doc``, with ``result`` set to ``func(text, spans)``, or null without spans."""
    doc_mentions = find_mentions(docs)
    patterns = LookupTable(learn_patterns(doc_mentions, config), ["pattern", "kind"])
    if patterns.fits_broadcast and patterns.row_count <= _MAX_BROADCAST_PATTERNS:
        scores = BroadcastModel(
            docs.sparkSession,
            {(row.pattern, row.kind): row.score for row in patterns.rows.collect()},
        )

        def apply_with_broadcast(texts: pa.Array) -> list[list]:
            rows = (
                (text, text and _extract_spans(text, scores.value))
                for text in _prefilter_texts(texts)
            )
            return [[func(text, spans) if spans else None for text, spans in rows]]

        return with_text_columns(
            docs.select(struct("*").alias("doc"), "text"),
            apply_with_broadcast,
            make_schema(result=return_type),
        )

    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply_after_join(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                text and func(text, [tuple(span.values()) for span in doc_spans])
                for text, doc_spans in rows
            ],
            arrow_type,
        )

    text = when(col("spans").isNotNull(), make_valid_utf8("doc.text"))
    return join_on_document_key(
        docs, _spans_by_document(doc_mentions, patterns.rows)
    ).withColumn("result", apply_after_join(text, "spans"))


def with_pii_spans(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``, an array of ``(start, end, kind, by_rule)`` sorted by start and then kind.

    Offsets are in code points and ``end`` is exclusive. Rule-based spans are always included and may overlap across
    kinds; inferred spans never overlap another span. A null text has no spans. Rows with null or duplicate ids each get
    the spans of their own text.
    """
    results = _apply_to_spans(docs, config, lambda _, spans: spans, _SPANS_TYPE)
    spans = coalesce("result", array().cast(_SPANS_TYPE))
    return results.select(col("doc").withField("spans", spans).alias("doc")).select(
        "doc.*"
    )


def find_pii_spans(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return just the ``doc_id`` and ``spans`` columns of ``with_pii_spans``, scanning the texts only once."""
    doc_mentions = find_mentions(docs)
    doc_spans = join_lookup(
        doc_mentions.drop("mentions"),
        _spans_by_document(doc_mentions, learn_patterns(doc_mentions, config)),
        DOCUMENT_KEY,
    )
    return doc_spans.select(
        "doc_id", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    length: str | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. If ``length`` names a column, it is updated to the new
    length of each redacted text. All rows are kept. Other columns and texts without spans, including nulls, are
    unchanged.
    """
    results = _apply_to_spans(docs, config, _redact_text, STRING)
    redacted_text = col("result")
    redacted_doc = col("doc").withField("text", redacted_text)
    if length:
        redacted_doc = redacted_doc.withField(
            length, F.length(redacted_text).cast(docs.schema[length].dataType)
        )
    return results.select(
        when(redacted_text.isNotNull(), redacted_doc).otherwise(col("doc")).alias("doc")
    ).select("doc.*")
