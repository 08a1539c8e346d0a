"""Detect license statements using conditional compression.

Text blocks around license keywords are compressed with zstandard, once without a dictionary and
once with each template as a raw dictionary. The more bytes a template saves, the more of its text
the block contains. Candidate templates are then aligned with the block word by word, since the few
words that distinguish related licenses barely affect the compressed size.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from orderflow.llm.frames import map_texts, with_struct_fields
from orderflow.llm.license_templates import LicenseTemplate, standard_templates

#: Only text near one of these keywords is scanned. Matching is case-insensitive.
LICENSE_KEYWORD_PATTERN = r"licen[cs]|copyright|rights\W+reserved|public\W+domain|permission|commons|\bcc(?:0|.by)|gpl"

#: Words that distinguish one license from another, in addition to those in its identifier.
_DISTINGUISHING_WORDS = frozenset(
    "affero apache boost eclipse lesser mozilla nc nd noderivatives noncommercial not sa"
    " sharealike".split()
)
#: Words that negate a statement just after them: "not licensed under", "no longer released under".
_NEGATION_WORDS = frozenset({"longer", "never", "not"})
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
#: This level stores unmatched bytes uncompressed, so entropy coding does not distort the savings.
_COMPRESSION_LEVEL = -1
#: A candidate template must save at least this fraction of the bytes it saves on its own text.
_MIN_SAVINGS_RATIO = 0.3
#: Savings that framing overhead can absorb. A short tag that saves no more is always a candidate.
_FRAMING_BYTES = 6
#: The maximum number of consecutive non-template words within one statement.
_MAX_GAP_WORDS = 12

_MATCH_SCHEMA = (
    "struct<license string, start int, end int, saved_bytes int, similarity double,"
    " missing_words array<string>, added_words array<string>>"
)


class _Match(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = 0.75,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column listing the license statements in each text, ordered by position.

    Each match has the ``license``, ``start`` and ``end`` offsets in code points, ``saved_bytes``,
    ``missing_words`` and ``added_words`` relative to the template, and ``similarity``, the ratio of
    shared words to all words. When matches overlap, the closest is kept, with ties broken by
    license identifier. Negated statements ("not licensed under") are ignored. Templates default to
    ``standard_templates``.

    Each text is scanned independently and in full, without a shuffle, so duplicates are preserved.
    Null and empty texts yield an empty list. An existing ``licenses`` column is replaced.
    """
    resolved_templates = standard_templates() if templates is None else templates
    scanner = _Scanner(resolved_templates, cues, min_similarity)

    def scan_batch(texts: pa.Array) -> Iterator[tuple[list[tuple]]]:
        has_keyword = pc.match_substring_regex(
            texts, cues, ignore_case=True
        ).to_pylist()
        for text, is_candidate in zip(texts, has_keyword):
            yield (
                [*map(tuple, scanner.statements(text.as_py()))] if is_candidate else [],
            )

    return with_struct_fields(
        docs, map_texts(scan_batch, f"licenses array<{_MATCH_SCHEMA}>", text_column)
    )


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


class _CompiledTemplate:
    """A license template, tokenized and loaded as a compression dictionary."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.words = [_normalize_word(word) for word in _WORD.findall(template.text)]
        self.decisive = _DISTINGUISHING_WORDS | {
            _normalize_word(word) for word in _WORD.findall(self.license)
        }
        encoded = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(
            encoded, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._primed = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
        exact_match_savings = self.saved(
            encoded, len(zstandard.compress(encoded, _COMPRESSION_LEVEL))
        )
        self.enough_saved = _MIN_SAVINGS_RATIO * (exact_match_savings - _FRAMING_BYTES)

    def saved(self, block: bytes, baseline_size: int) -> int:
        return baseline_size - len(self._primed.compress(block))


class _Scanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, min_similarity: float
    ) -> None:
        self._templates = list(templates)
        self._cues = re.compile(cues, re.IGNORECASE)
        self._min_similarity = min_similarity
        self._wordings_by_reach: dict[int, list[_CompiledTemplate]] = {}

    def statements(self, text: str) -> list[_Match]:
        """Return the best non-overlapping license matches in ``text``."""
        keyword_offsets = [keyword.start() for keyword in self._cues.finditer(text)]
        candidates = [
            scored_match
            for radius, templates in self._wordings().items()
            for block in _iter_candidate_blocks(text, keyword_offsets, radius)
            for scored_match in self._rated_matches(block, templates)
        ]
        selected: list[_Match] = []
        is_covered = bytearray(len(text))
        for _, match in sorted(candidates):
            if not any(is_covered[match.start : match.end]):
                is_covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _wordings(self) -> dict[int, list[_CompiledTemplate]]:
        """Return the compiled templates, grouped by search radius around a keyword.

        The radius scales with template length, as a short notice is hard to detect in a long block.
        Templates are compiled lazily because compressors cannot be serialized to executors.
        """
        if not self._wordings_by_reach:
            for template in self._templates:
                radius = 1 << (len(template.text) * 5 // 4 + 16).bit_length()
                self._wordings_by_reach.setdefault(radius, []).append(
                    _CompiledTemplate(template)
                )
        return self._wordings_by_reach

    def _rated_matches(
        self, block: list[re.Match], compiled_templates: list[_CompiledTemplate]
    ) -> Iterator[tuple[int, _Match]]:
        """Yield ``(score, match)`` for each verified match in a block. Lower scores are better."""
        words = [_normalize_word(word[0]) for word in block]
        encoded = " ".join(words).encode()
        baseline_size = len(zstandard.compress(encoded, _COMPRESSION_LEVEL))
        savings = [
            (template.saved(encoded, baseline_size), template)
            for template in compiled_templates
        ]
        for saved_bytes, template in sorted(savings, key=lambda pair: -pair[0]):
            if saved_bytes < template.enough_saved:
                continue
            for start, end, missing, added in _find_alignments(template.words, words):
                if _is_negated(block, start):
                    continue
                shared_count = len(template.words) - len(missing)
                differing_words = missing + added
                similarity = shared_count / (shared_count + len(differing_words))
                if similarity >= self._min_similarity and template.decisive.isdisjoint(
                    differing_words
                ):
                    span = block[start].start(), block[end - 1].end()
                    match = _Match(
                        template.license, *span, saved_bytes, similarity, missing, added
                    )
                    yield len(differing_words) - shared_count, match


def _iter_candidate_blocks(
    text: str, cues: list[int], radius: int
) -> Iterator[list[re.Match]]:
    """Yield tokenized blocks around the keyword offsets in ``cues``.

    Blocks may overlap, so that all text within ``radius`` of a keyword falls in a single block.
    """
    groups: list[list[int]] = []
    for offset in cues:
        if not groups or offset > groups[-1][0] + radius:
            groups.append([])
        groups[-1].append(offset)
    for group in groups:
        yield list(_WORD.finditer(text, max(group[0] - radius, 0), group[-1] + radius))


def _is_negated(block: list[re.Match], start: int) -> bool:
    """Check for a negation in the three words before ``start``, within the same clause."""
    prefix = block[start].string[
        block[max(start - 3, 0)].start() : block[start].start()
    ]
    return not _NEGATION_WORDS.isdisjoint(
        re.split(r"[^\w ]", prefix)[-1].lower().split()
    )


def _find_alignments(
    template: list[str], words: list[str]
) -> Iterator[tuple[int, int, list, list]]:
    """Yield ``(start, end, missing, added)`` for each fuzzy match of ``template`` in ``words``."""
    remaining: list[str | None] = list(words)
    while True:
        anchor = SequenceMatcher(
            None, remaining, template, autojunk=False
        ).find_longest_match()
        if anchor.size < max(min(2, len(template)), len(template) // 8, 1):
            return
        padding = min(len(template) // 3, _MAX_GAP_WORDS)
        window_start = max(anchor.a - anchor.b - padding, 0)
        window = remaining[window_start : anchor.a - anchor.b + len(template) + padding]
        runs = SequenceMatcher(
            None, window, template, autojunk=False
        ).get_matching_blocks()[:-1]
        text_indices = {
            window_start + run.a + offset for run in runs for offset in range(run.size)
        }
        template_indices = {
            run.b + offset for run in runs for offset in range(run.size)
        }
        start, end = min(text_indices), max(text_indices) + 1
        yield (
            start,
            end,
            [word for i, word in enumerate(template) if i not in template_indices],
            [words[i] for i in range(start, end) if i not in text_indices],
        )
        remaining[anchor.a : anchor.a + anchor.size] = [None] * anchor.size
