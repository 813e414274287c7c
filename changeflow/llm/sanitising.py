"""Mask personal data (PII) and the terms that could disclose it.

Masking an address is of little use if a rare name next to it identifies the same person. This
follows the model of Sánchez and Batet ("C-sanitized", 2016), with the corpus as the attacker's
knowledge. Pick a term occurrence at random, and let ``c`` be the event that it lies near a given
protected entity. A term ``t`` then discloses the fraction

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

of that entity's information content. If this reaches a threshold, the term is generalised to its
prefix, provided that the prefix discloses less, and is otherwise removed. Everything runs in the JVM.

Every term near an entity is scored, even if they co-occur in only one document. Since a few
co-occurrences may be due to chance, ``p(c | t)`` is smoothed towards ``p(c)``, more strongly for
rarer terms.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    format_string,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    rpad,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from changeflow.functions.rows import any_of, evaluate_once
from changeflow.llm.bloom import build_bloom_filter, passes_bloom_filter
from changeflow.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    unique_column_name,
    join_results,
)
from changeflow.llm.entities import (
    PERSONAL_DATA,
    TERM_CHARACTERS,
    EntityKind,
    find_entities,
    locate_matches,
)
from changeflow.sources.scratch import materialize, release

GENERALISED = "generalised"
REMOVED = "removed"
# A term is common if its relative frequency exceeds 1 / MAX_COMMON_TERMS, so there are always
# fewer than this many common terms.
MAX_COMMON_TERMS = 20_000

_TERM_PATTERN = f"[{TERM_CHARACTERS}]+"
_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,replacement:string>>"
_Slicer = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising disclosing terms.

    Attributes:
        threshold: Fraction of an entity's information content at which a term counts as disclosing.
        context_chars: A term is near an entity if it lies entirely within this many characters.
        smoothing: Pseudocount added to each term, treated as occurrences at random positions.
        prefix_chars: Number of leading characters kept when a term is generalised.
    """

    threshold: float = 0.9
    context_chars: int = 80
    smoothing: float = 1.0
    prefix_chars: int = 3


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityKind] = PERSONAL_DATA,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Mask protected entities and disclosing terms in the full ``text`` of each document.

    A disclosing term is masked wherever it occurs, including in texts that contain no entity.

    Terms are runs of letters and digits; terms and entities are compared in lower case. Entities
    of different kinds may overlap, and all are reported. A null or empty text is unchanged and has
    no spans. Rows with the same id and text get the same result and count once in the statistics.
    Empty input gives an empty result, and an existing ``spans`` column is replaced.

    Returns:
        ``docs`` with the sanitised ``text`` and its ``spans`` sorted by position: the ``start``
        and ``end`` in code points of the original text, the ``kind``, and the ``replacement``.
        The kind is an entity kind, ``GENERALISED`` or ``REMOVED``.
    """
    texts = docs.select(*document_key(), "text")
    has_entity = any_of(kind.occurs_in(col("text")) for kind in kinds)
    entity_texts = materialize(texts.where(has_entity))
    entities = materialize(find_entities(entity_texts, kinds))
    duplicate_keys = materialize(
        texts.groupBy(*DOCUMENT_KEY).count().where(col("count") > 1)
    )
    unique_entity_texts = _deduplicate_repeated_keys(entity_texts, duplicate_keys)
    contexts = materialize(
        _extract_context_terms(unique_entity_texts, entities, policy.context_chars)
    )
    context_terms = materialize(contexts.select("term").distinct())
    term_counts = _count_terms(
        _deduplicate_repeated_keys(texts, duplicate_keys),
        context_terms,
        policy.prefix_chars,
    )
    vocabulary = materialize(term_counts)
    corpus_size = vocabulary.agg(F.sum("occurrences")).first()[0] or 1
    disclosing_terms = materialize(
        find_disclosing_terms(contexts, vocabulary, corpus_size, policy)
    )

    may_disclose = passes_bloom_filter(
        _materialize_bloom_filter(disclosing_terms, "term"), "match"
    )
    bloom_hits = (
        _explode_terms(texts, "match", *DOCUMENT_KEY).where(may_disclose).drop("match")
    )
    candidate_keys = materialize(
        _deduplicate(bloom_hits.union(entities.select(*DOCUMENT_KEY)))
    )
    candidate_docs, clean_docs = _split_by_hash(docs, candidate_keys)
    release(entity_texts, duplicate_keys, contexts, context_terms, candidate_keys)
    candidate_docs = materialize(candidate_docs)

    term_matches = locate_matches(
        candidate_docs.select(*document_key(), "text"),
        _TERM_PATTERN,
        may_disclose,
        lower,
    )
    common_terms = vocabulary.where(
        col("occurrences") > corpus_size / MAX_COMMON_TERMS
    ).select("term")
    term_spans = _join_disclosing_terms(
        term_matches.withColumnRenamed("match", "term"), disclosing_terms, common_terms
    )
    entity_spans = entities.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    span_columns = [*DOCUMENT_KEY, "start", "end", "kind", "replacement"]
    edits = materialize(
        _collect_edits(
            entity_spans.select(span_columns).union(term_spans.select(span_columns))
        )
    )
    release(entities, vocabulary, disclosing_terms)
    # Most documents have neither an entity nor a Bloom filter hit, so they bypass the shuffle.
    empty_spans = array().cast(_SPANS_TYPE)
    return join_results(candidate_docs, edits, _apply_edits).union(
        clean_docs.withColumn("spans", empty_spans)
    )


def find_disclosing_terms(
    contexts: DataFrame,
    vocabulary: DataFrame,
    corpus_size: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return each ``term`` that discloses an entity, with its span ``kind`` and ``replacement``.

    Args:
        contexts: One (``entity``, ``term``) row per occurrence of a term near an entity.
        vocabulary: Every ``term`` in the corpus with its number of ``occurrences``. Terms that
            never occur near an entity may be aggregated under their generalised form.
        corpus_size: Total number of term occurrences in the corpus.
        policy: Threshold and generalisation settings.
    """
    prefix = substring("term", 1, policy.prefix_chars)
    prefix_counts = vocabulary.groupBy(prefix.alias("term")).agg(
        F.sum("occurrences").alias("occurrences")
    )
    terms = _filter_by_disclosure(contexts, vocabulary, corpus_size, policy)
    prefixes = _filter_by_disclosure(
        contexts.withColumn("term", prefix), prefix_counts, corpus_size, policy
    )
    joined = terms.join(prefixes.toDF("prefix"), prefix == col("prefix"), "left")
    can_generalise = col("prefix").isNull() & (length("term") > policy.prefix_chars)
    return joined.select(
        "term",
        when(can_generalise, GENERALISED).otherwise(REMOVED).alias("kind"),
        when(can_generalise, _generalise_term(policy.prefix_chars))
        .otherwise("")
        .alias("replacement"),
    )


def _generalise_term(prefix_chars: int) -> Column:
    return concat(substring("term", 1, prefix_chars), lit("…"))


def _materialize_bloom_filter(df: DataFrame, column_name: str) -> DataFrame:
    return materialize(build_bloom_filter(df, column_name))


def _split_by_hash(docs: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into those whose ``text_hash`` is in ``hashes`` and the rest.

    The first DataFrame may include Bloom filter false positives.
    """
    hash_column, (_, text_hash) = unique_column_name(docs, "_text_hash"), document_key()
    hashed_docs = docs.withColumn(hash_column, text_hash)
    may_match = passes_bloom_filter(
        _materialize_bloom_filter(hashes, "text_hash"), hash_column
    )
    return hashed_docs.where(may_match).drop(hash_column), hashed_docs.where(
        ~may_match
    ).drop(hash_column)


def _filter_by_disclosure(
    contexts: DataFrame,
    vocabulary: DataFrame,
    corpus_size: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return the distinct terms that reach the disclosure threshold for any entity.

    Both joins use pre-aggregated counts, so an entity has one row per term however often it occurs.
    """
    pair_counts = contexts.groupBy("entity", "term").agg(count("*").alias("together"))
    context_sizes = contexts.groupBy("entity").agg(count("*").alias("context_size"))
    pair_stats = pair_counts.join(context_sizes, "entity").join(vocabulary, "term")
    prior = col("context_size") / corpus_size
    information_content = -log(prior)
    # Cap the count, because a term between two mentions of the same entity is counted twice.
    cooccurrences = least("together", "occurrences")
    posterior = (cooccurrences + policy.smoothing * prior) / (
        col("occurrences") + policy.smoothing
    )
    pmi = log(posterior) + information_content
    is_disclosing = (information_content > 0) & (
        pmi >= policy.threshold * information_content
    )
    return pair_stats.where(is_disclosing).select("term").distinct()


def _join_disclosing_terms(
    term_matches: DataFrame, disclosing_terms: DataFrame, common_terms: DataFrame
) -> DataFrame:
    """Return occurrences of disclosing terms, broadcasting common terms to avoid join skew."""
    redaction = struct("kind", "replacement")
    common_lookup = common_terms.join(disclosing_terms, "term", "left").select(
        "term", redaction.alias("settled")
    )
    broadcast_joined = term_matches.join(broadcast(common_lookup), "term", "left")
    is_rare = col("settled").isNull()
    # Salt the remaining common terms: a position-based key matches no term and distributes evenly.
    join_key = when(is_rare, col("term")).otherwise(
        concat_ws(" ", *DOCUMENT_KEY, "start")
    )
    salted = broadcast_joined.where(
        is_rare | col("settled.kind").isNotNull()
    ).withColumn("term", join_key)
    joined = salted.join(
        disclosing_terms.select("term", redaction.alias("found")), "term", "left"
    )
    redactions = joined.withColumn("treatment", coalesce("settled", "found"))
    return redactions.select(*DOCUMENT_KEY, "start", "end", "treatment.*").dropna(
        subset="kind"
    )


def _deduplicate(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(list(DOCUMENT_KEY))


def _deduplicate_repeated_keys(
    texts: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Like ``_deduplicate``, but shuffle only the duplicated rows if ``duplicate_keys`` is small."""
    if duplicate_keys.isEmpty():
        return texts
    flagged = join_results(
        texts, duplicate_keys, lambda found: {"is_repeated": found.isNotNull()}
    )
    return flagged.where(~col("is_repeated")).unionByName(
        _deduplicate(flagged.where("is_repeated"))
    )


def _extract_terms(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _explode_terms(
    texts: DataFrame, output_column: str, *passthrough_columns: str
) -> DataFrame:
    raw_terms = texts.select(
        *passthrough_columns, explode(_extract_terms("text")).alias(output_column)
    )
    return raw_terms.withColumn(output_column, lower(output_column))


def _count_terms(
    texts: DataFrame, context_terms: DataFrame, prefix_chars: int
) -> DataFrame:
    """Count term occurrences.

    Only ``context_terms`` are scored, so the long tail of other terms is aggregated by prefix.
    """
    use_full_term = passes_bloom_filter(
        _materialize_bloom_filter(context_terms, "term"), "term"
    ) | (length("term") <= prefix_chars)
    group_key = when(use_full_term, col("term")).otherwise(
        _generalise_term(prefix_chars)
    )
    terms = _explode_terms(texts, "term").select(group_key.alias("term"))
    return terms.groupBy("term").agg(count("*").alias("occurrences"))


def _transform_spans(
    spans: Column, func: Callable[[_Slicer, Column], Column]
) -> Column:
    """Apply ``func`` to each span, passing it a function that slices ``text`` by position.

    Slicing UTF-8 scans from the start of the string each time, which takes quadratic time on a
    long list of addresses. The text is therefore sliced in fixed-width UTF-32.
    """

    def map_spans(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), utf32_slice), "UTF-32")

        return transform(spans, lambda span: func(slice_text, span))

    return when(spans.isNotNull(), evaluate_once(encode("text", "UTF-32"), map_spans))


def _extract_context_terms(
    texts: DataFrame, entities: DataFrame, width: int
) -> DataFrame:
    def extract_context(slice_text: _Slicer, span: Column) -> Column:
        # Read one extra character, so a term at the outer edge is known to exceed the window.
        # A term at the inner edge directly adjoins the entity. Both are dropped.
        before = slice_text(greatest(span["start"] - width - 1, lit(0)), span["start"])
        after = slice_text(span["end"], span["end"] + width + 1)
        sides = [
            regexp_replace(side, rf"\A{_TERM_PATTERN}|{_TERM_PATTERN}\z", "")
            for side in (lpad(before, width + 1, " "), rpad(after, width + 1, " "))
        ]
        return struct(
            span["entity"].alias("entity"), concat_ws(" ", *sides).alias("context")
        )

    span = struct(xxhash64("kind", lower("match")).alias("entity"), "start", "end")
    spans = entities.groupBy(*DOCUMENT_KEY).agg(collect_list(span).alias("spans"))
    texts_with_spans = join_results(
        texts, spans, lambda found: {"spans": found["spans"]}
    )
    contexts = texts_with_spans.select(
        inline(_transform_spans(col("spans"), extract_context))
    )
    raw_terms = contexts.select(
        "entity", explode(_extract_terms("context")).alias("term")
    )
    return raw_terms.withColumn("term", lower("term"))


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Collect each document's sorted spans, adding ``reach``, the maximum end of earlier spans."""
    is_term = col("kind").isin(GENERALISED, REMOVED)
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", is_term, "end", "kind")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = struct("start", "reach", "end", "kind", "replacement")
    return (
        spans.withColumn("reach", coalesce(max_previous_end, lit(0)))
        .where(~is_term | (col("end") > col("reach")))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(found: Column) -> dict[str, Column]:
    def build_segment(slice_text: _Slicer, edit: Column) -> Column:
        return concat(slice_text(edit["reach"], edit["start"]), edit["replacement"])

    edits = found["edits"]
    suffix = substr("text", array_max(edits["end"]) + 1)
    edited_text = concat(array_join(_transform_spans(edits, build_segment), ""), suffix)
    spans = transform(edits, lambda edit: edit.dropFields("reach"))
    return {
        "text": coalesce(edited_text, "text"),
        "spans": coalesce(spans, array().cast(_SPANS_TYPE)),
    }
