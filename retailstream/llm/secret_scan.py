"""Detect credentials in text using regex patterns for known formats and sliding-window entropy for unknown ones."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from retailstream.llm.frames import text_or_empty

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    ``pattern`` must be valid in both Python and RE2.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ``characters`` if any ``window`` reaches ``min_bits`` per character.

    A run shorter than the window but at least ``min_length`` long is scored as a whole, with the threshold scaled
    to the maximum entropy possible for its length.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    min_length: int = 16

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{min(self.min_length, self.window)},}}"

    def looks_random(self, candidate: str) -> bool:
        window = min(self.window, len(candidate))
        threshold = (
            self.min_bits
            if window == self.window
            else self.min_bits * math.log(window, self.window)
        )
        return any(
            entropy >= threshold for entropy in iter_window_entropies(candidate, window)
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)

# Ordered from narrowest to widest. About 99% of random window-length strings meet their class's entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.55),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 3.85),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress high-entropy false positives by matching the full value or the preceding text."""

    values: Sequence[str] = (
        # UUIDs; plain numbers; words, and names or paths made of words; placeholders and sequential characters.
        "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
        "[0-9+/_-]+",
        "(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z0-9])(?:[A-Z]++|[a-z]?[0-9]*+)(?![A-Za-z0-9])|[+/_-])++[0-9]{0,4}",
        "(?i).*?(example|placeholder|abcdefghij|0123456789).*",
    )
    # Commit ids, checksums and inline images.
    lead_ins: Sequence[str] = (
        r"(?i)\b(commit|checksum|md5|sha-?(1|256|384|512))[ :=]+",
        ";base64,",
    )
    lead_in_chars: int = 24

    def allows(self, text: str, start: int, end: int) -> bool:
        value = text[start:end]
        prefix = text[max(start - self.lead_in_chars, 0) : start]
        return any(re.fullmatch(pattern, value) for pattern in self.values) or any(
            re.search(pattern + r"\Z", prefix) for pattern in self.lead_ins
        )


@dataclass(frozen=True)
class SecretScanner:
    """A pattern- and entropy-based secret detector.

    With ``whole_matches``, a pattern's span covers the full match, such as ``token=...``, instead of just the secret.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: AllowList = AllowList()
    whole_matches: bool = False

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start, then by ``shapes`` and ``classes`` order.

        Entropy candidates are skipped if they are allowlisted or fully covered by earlier findings. Pattern matches
        are exempt from both checks.
        """
        findings = [
            (rule.kind, *match.span(0 if self.whole_matches else rule.group))
            for rule in self.shapes
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in findings:
            covered[start:end] = b"\1" * (end - start)
        for char_class in self.classes:
            for match in re.finditer(char_class.pattern, text):
                start, end = match.span()
                if covered.find(0, start, end) < 0 or self.allowed.allows(
                    text, start, end
                ):
                    continue
                if char_class.looks_random(match[0]):
                    findings.append((char_class.kind, start, end))
                    covered[start:end] = b"\1" * (end - start)
        return sorted(findings, key=lambda span: span[1])


def iter_window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window.

    Each step changes only two character counts, so the sum of n log n is updated incrementally.
    """
    terms = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    counts, total = dict.fromkeys(candidate, 0), 0.0
    for end, char_in in enumerate(candidate, 1):
        total += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if end >= window:
            yield math.log2(window) - total / window
            char_out = candidate[end - window]
            total += terms[counts[char_out] - 1] - terms[counts[char_out]]
            counts[char_out] -= 1


def find_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    scanner: SecretScanner = SecretScanner(),
    output_column: str = "secrets",
) -> DataFrame:
    """Add ``output_column``, an array with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are zero-based and counted in code points; ``end`` is exclusive. Each row is scanned in full and
    independently, without a shuffle. Null or empty text produces an empty array.
    """
    candidate_pattern = "|".join(
        f"(?:{rule.pattern})" for rule in (*scanner.shapes, *scanner.classes)
    )

    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with one linear pass in Arrow to avoid converting most texts to Python strings.
        has_candidate = pc.match_substring_regex(texts, candidate_pattern).to_pylist()
        return pa.array(
            [
                scanner.spans(texts[i].as_py()) if hit else []
                for i, hit in enumerate(has_candidate)
            ],
            SPANS_TYPE,
        )

    return docs.withColumn(output_column, scan(text_or_empty(text)))
