"""Detect license statements using conditional compression.

Text that contains a license compresses much better with that license as the dictionary. Each block
around a cue word is compressed with every template as a raw zstandard dictionary, and templates are
ranked by compression savings. Compression cannot detect a single word that changes a license's
meaning, so the top candidates are then diffed against the block word by word. Short templates are
always diffed, since their small savings can be masked by the surrounding text.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from changeflow.llm.license_templates import TEMPLATES, LicenseTemplate
from changeflow.llm.tasks import Columns, add_columns

LICENSE_CUE_PATTERN = r"licen[cs]|rights\W+reserved|copyright\W+notice|public\W+domain"
# The fraction of its own compressed size that a long template must save to be diffed word by word.
MIN_COMPRESSION_SAVING = 0.3
# Statements that differ by up to this many words are reported regardless of template length.
DIFFERENCE_REPORT_THRESHOLD = 3
# A confirmed finding may differ in up to this fraction of the template's words, none decisive.
MAX_DIFFERENCE = 0.15
DECISIVE_WORDS = frozenset(
    "no non nor not never only except unless lesser affero nc nd sa "
    "commercial noncommercial noderivatives sharealike".split()
)
# Nearby cues are merged into one block, up to this multiple of the longest template's length.
_TEMPLATES_PER_BLOCK = 4

# Captures a word or a number with its decimals. Skips numbered list markers at the start of a line.
_WORD_PATTERN = re.compile(
    r"^[^\w\n]{0,12}\d[.)] |(\d+(?:\.\d+)*|[^\W\d_]+)", re.MULTILINE
)
_FINDING_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("license", pa.string()),
        ("saving", pa.float64()),
        ("is_confirmed", pa.bool_()),
        ("missing_words", pa.list_(pa.string())),
        ("added_words", pa.list_(pa.string())),
    ]
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_CUE_PATTERN,
) -> DataFrame:
    """Scan each full text for license statements and add them as ``findings``, without a shuffle.

    Matching ignores case, punctuation, comment markers and line breaks. Each finding has ``start``
    and ``end`` code point offsets, the ``license``, the ``saving`` used to rank it, and the
    ``missing_words`` and ``added_words`` relative to the template. If any of those words is a
    number or in ``DECISIVE_WORDS``, ``is_confirmed`` is false and the finding needs manual review.
    A match that exceeds ``MAX_DIFFERENCE`` for a short template is also reported as unconfirmed, as
    long as most template words are present and neither the missing nor the added word count exceeds
    ``DIFFERENCE_REPORT_THRESHOLD``. Ties are broken by compression rank, then by template order.

    Rows are scanned independently, so duplicate rows and null ids need no special handling. Null or
    empty text has no findings, and empty input gives an empty result. An existing ``findings``
    column is overwritten.

    Args:
        docs: The input documents.
        templates: The license templates to match.
        cues: A case-insensitive regular expression that must match within every template.
    """
    templates = tuple(templates)
    if not templates or not all(
        re.search(cues, template.wording, re.I) for template in templates
    ):
        raise ValueError("there must be templates, and each must hold a cue")

    def scan_batch(texts: pa.Array) -> Columns:
        scanner = _get_scanner(templates, cues)
        candidates = pc.if_else(
            pc.match_substring_regex(texts, cues, ignore_case=True), texts, None
        )
        decoded = (
            raw and raw.decode(errors="replace")
            for raw in candidates.cast("binary").to_pylist()
        )
        return [[scanner.scan(text) if text else [] for text in decoded]]

    return add_columns(
        docs, ["text"], scan_batch, pa.schema([("findings", pa.list_(_FINDING_TYPE))])
    )


class _Finding(NamedTuple):
    start: int
    end: int
    license: str
    saving: float
    is_confirmed: bool
    missing_words: list[str]
    added_words: list[str]


class _TextBlock:
    """A text span tokenized into lowercase, spelling-normalized words with their offsets."""

    def __init__(self, text: str, start: int, end: int):
        matches = [
            match for match in _WORD_PATTERN.finditer(text, start, end) if match[1]
        ]
        self.words = [match[1].lower().replace("licenc", "licens") for match in matches]
        self.spans = [match.span() for match in matches]
        # Pad the content because zstandard finds no matches in the last bytes of its input.
        self.content = f" {' '.join(self.words)} 01234567".encode()


class _CompiledTemplate:
    """A license template with a prebuilt dictionary compressor and sequence matcher."""

    def __init__(self, template: LicenseTemplate):
        self._license = template.license
        block = _TextBlock(template.wording, 0, len(template.wording))
        self._matcher = SequenceMatcher(b=block.words, autojunk=False)
        self.words = block.words
        self._harmless = int(MAX_DIFFERENCE * len(block.words))
        self.is_short = self._harmless < DIFFERENCE_REPORT_THRESHOLD
        self.compressor = _compressor(block.content)
        self.best_saving = _size(_compressor(), block) - _size(self.compressor, block)

    def compare(self, block: _TextBlock, saving: float) -> tuple[int, _Finding] | None:
        """Return (score, finding) for the best-matching span, or None if it differs too much."""
        self._matcher.set_seq1(block.words)
        # Anchor on the longest common run so the alignment cannot extend into another statement.
        anchor = self._matcher.find_longest_match()
        tolerance = max(self._harmless, DIFFERENCE_REPORT_THRESHOLD)
        offset = max(0, anchor.a - anchor.b - tolerance)
        window = block.words[offset : anchor.a - anchor.b + len(self.words) + tolerance]
        self._matcher.set_seq1(window)
        runs = self._matcher.get_matching_blocks()[:-1]
        if not runs:
            return None
        start, end = runs[0].a, runs[-1].a + runs[-1].size
        block_matches = {run.a + i for run in runs for i in range(run.size)}
        template_matches = {run.b + i for run in runs for i in range(run.size)}
        added = [window[i] for i in range(start, end) if i not in block_matches]
        missing = [
            word for i, word in enumerate(self.words) if i not in template_matches
        ]
        difference = max(len(added), len(missing))
        if difference > tolerance or len(missing) >= len(template_matches):
            return None
        is_decisive = any(
            w in DECISIVE_WORDS or w[0].isdigit() for w in added + missing
        )
        is_confirmed = difference <= self._harmless and not is_decisive
        span = block.spans[offset + start][0], block.spans[offset + end - 1][1]
        score = len(template_matches) - len(added) - len(missing)
        return score, _Finding(
            *span, self._license, saving, is_confirmed, missing, added
        )


class _LicenseScanner:
    """A scanner over a set of compiled templates, cached per Python worker."""

    def __init__(self, templates: tuple[LicenseTemplate, ...], cues: str):
        self._cues = re.compile(cues, re.IGNORECASE)
        self._plain = _compressor()
        self._dictionaries = [_CompiledTemplate(template) for template in templates]
        # Enough context on each side of a cue for a template plus comment markers and indentation.
        self._reach = 3 * max(len(template.wording) for template in templates) // 2 + 50

    def scan(self, text: str) -> list[_Finding]:
        """Return findings sorted by offset, rescanning the text on both sides of each match."""
        findings, last_end = [], 0
        for block_start, block_end in self._candidate_blocks(text):
            pending_spans = [(max(block_start, last_end), block_end)]
            while pending_spans:
                start, end = pending_spans.pop()
                if self._cues.search(text, start, end) and (
                    finding := self._best_fit(_TextBlock(text, start, end))
                ):
                    pending_spans.append((start, finding.start))
                    # Matches after the last cue may be truncated; the next block has them in full.
                    if finding.start < block_end - self._reach:
                        findings.append(finding)
                        pending_spans.append((finding.end, end))
                        last_end = max(last_end, finding.end)
        return sorted(findings)

    def _candidate_blocks(self, text: str) -> Iterator[tuple[int, int]]:
        block = None
        for cue in self._cues.finditer(text):
            start = max(0, cue.start() - self._reach)
            end = cue.end() + self._reach
            if (
                block
                and start < block[1]
                and end - block[0] <= _TEMPLATES_PER_BLOCK * self._reach
            ):
                start = block[0]
            elif block:
                yield block
            block = start, end
        if block:
            yield block

    def _best_fit(self, block: _TextBlock) -> _Finding | None:
        baseline_size = _size(self._plain, block)
        savings = {
            tmpl: (baseline_size - _size(tmpl.compressor, block))
            / max(tmpl.best_saving, 1)
            for tmpl in self._dictionaries
        }
        ranked = sorted(savings, key=savings.get, reverse=True)
        candidates = [
            tmpl
            for tmpl in ranked
            if tmpl.is_short or savings[tmpl] >= MIN_COMPRESSION_SAVING
        ]
        matches = [
            match
            for tmpl in candidates
            if (match := tmpl.compare(block, savings[tmpl]))
        ]
        return max(matches, key=lambda match: match[0])[1] if matches else None


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[LicenseTemplate, ...], cues: str) -> _LicenseScanner:
    return _LicenseScanner(templates, cues)


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=raw)


def _size(compressor: zstandard.ZstdCompressor, block: _TextBlock) -> int:
    return len(compressor.compress(block.content))
