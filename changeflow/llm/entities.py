"""Regex-based PII detection with match offsets, running entirely in the JVM.

The patterns use possessive quantifiers and restrict where a match can start, so a sequence of a
million letters or digits causes neither quadratic backtracking nor a stack overflow.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    exists,
    forall,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from changeflow.functions.rows import evaluate_once
from changeflow.llm.documents import DOCUMENT_KEY

# The characters that make up a term, for use inside a regex character class.
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Matches per run when computing offsets. Longer runs shuffle fewer rows but take longer to sum.
RUN_MATCHES = 256


@dataclass(frozen=True)
class EntityKind:
    """A type of sensitive entity and the rules for detecting it.

    Attributes:
        name: The label assigned to matching spans.
        pattern: A Java regular expression. Its leftmost non-overlapping matches are used.
        is_valid: An additional validator. A match that fails is dropped and is not rescanned.
        needs: A substring present in every match, used to skip texts that cannot match.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    needs: str = ""

    def occurs_in(self, text: Column) -> Column:
        """Return whether ``text`` contains an entity of this kind. The result is never null."""
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        has_valid_match = exists(matches, lambda match: self.is_valid(match))
        return when(text.contains(self.needs), has_valid_match).otherwise(False)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    octets = split(address, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = regexp_extract_all(reverse(match), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, luhn_value), lit(0), lambda a, b: a + b
    )
    return when(
        F.length(_extract_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

PERSONAL_DATA = (
    EntityKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        needs="@",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, needs="+"),
)


def entity_kind_from_phrases(name: str, phrases: Sequence[str]) -> EntityKind:
    """Build an entity kind that matches the given phrases as whole terms, ignoring case."""
    if not phrases or not all(phrases):
        raise ValueError("name at least one phrase, and no empty one")
    escaped_phrases = [
        "".join(f"\\x{{{ord(character):x}}}" for character in phrase)
        for phrase in sorted(phrases, key=len, reverse=True)
    ]
    term_char = f"[{TERM_CHARACTERS}]"
    return EntityKind(
        name, f"(?iu)(?<!{term_char})(?:{'|'.join(escaped_phrases)})(?!{term_char})"
    )


def locate_matches(
    texts: DataFrame,
    pattern: str,
    condition: Column | None = None,
    normalise: Callable[[Column], Column] = lambda match: match,
) -> DataFrame:
    """Return each regex ``match`` with its zero-based ``start`` and ``end`` code point offsets.

    Offsets are the cumulative length of the matches and the gaps between them, which takes linear
    time regardless of the match count. Lengths within a run of matches are summed map-side, so only
    matches that satisfy ``condition`` and the last match of each run are shuffled.

    Args:
        texts: The ``text`` for each ``DOCUMENT_KEY``. Matches from duplicate rows are deduplicated.
        pattern: A Java regular expression that never matches the empty string.
        condition: An optional filter on ``match``. By default, all matches are returned.
        normalise: Applied to each match before it is filtered and returned.
    """
    condition = lit(True) if condition is None else condition
    is_run_end = col("place") == RUN_MATCHES - 1
    end_in_run = aggregate(
        F.slice("sizes", 1, col("place") + 1), lit(0), lambda a, b: a + b
    )
    filtered = (
        _matches_in_runs(texts, pattern, normalise)
        .where(is_run_end | condition)
        .select(
            *DOCUMENT_KEY,
            "run",
            "place",
            "match",
            "length",
            end_in_run.alias("end_in_run"),
        )
        .distinct()
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("run", "place")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    run_start = F.sum(when(is_run_end, col("end_in_run"))).over(preceding_window)
    end = (coalesce(run_start, lit(0)) + col("end_in_run")).cast("int")
    spans = filtered.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    return spans.where(condition).select(*DOCUMENT_KEY, "start", "end", "match")


def _matches_in_runs(
    texts: DataFrame, pattern: str, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Return each ``match`` with its original ``length``, ``run`` and index in the run (``place``).

    ``sizes`` holds the length of each match in the run, including the gap that precedes it.
    """

    def build_segment(gap: Column, match: Column) -> Column:
        length = F.length(match)
        size = F.length(gap) + length
        return struct(
            normalise(match).alias("match"), length.alias("length"), size.alias("size")
        )

    def split_into_runs(segments: Column) -> Column:
        starts = sequence(lit(1), array_size(segments), lit(RUN_MATCHES))
        return transform(starts, lambda start: F.slice(segments, start, RUN_MATCHES))

    gaps = split("text", pattern)
    matches = regexp_extract_all("text", lit(pattern), 0)
    runs = evaluate_once(zip_with(gaps, matches, build_segment), split_into_runs)
    return (
        texts.select(*DOCUMENT_KEY, posexplode(runs).alias("run", "pieces"))
        .withColumn("sizes", col("pieces.size"))
        .select(
            *DOCUMENT_KEY, "run", "sizes", posexplode("pieces").alias("place", "piece")
        )
        .select(*DOCUMENT_KEY, "run", "sizes", "place", "piece.match", "piece.length")
        .where(col("match").isNotNull())
    )


def find_entities(texts: DataFrame, kinds: Sequence[EntityKind]) -> DataFrame:
    """Return valid matches for all ``kinds``, with the ``locate_matches`` columns plus ``kind``."""
    matches_by_kind = [
        locate_matches(texts, kind.pattern, kind.is_valid(col("match"))).withColumn(
            "kind", lit(kind.name)
        )
        for kind in kinds
    ]
    return reduce(lambda left, right: left.unionByName(right), matches_by_kind)
