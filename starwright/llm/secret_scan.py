"""Detect credentials in text using only built-in Spark functions, with no shuffle.

Regular expressions detect known secret formats. Other secrets are detected by computing Shannon entropy
incrementally over a sliding window on each long run of one character class. A run is reported if any
window reaches the entropy threshold, unless it matches the allow list. A fallback pass scans the
remaining text with a shorter window and smaller alphabets to detect short and single-case keys.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.expressions import let, running_totals

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARACTERS = 8
PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}

# Transitions that do not occur within ordinary words: lowercase to uppercase, or between a letter and a digit.
_CHAR_TRANSITION_PATTERN = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"


@dataclass(frozen=True)
class CharacterClass:
    """Rule flagging runs of ``alphabet`` where any ``window`` characters reach ``min_bits`` of entropy per character.

    A run also needs ``min_breaks`` case or digit transitions, since a short identifier can have a key's entropy.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    min_breaks: int = 0

    @property
    def pattern(self) -> str:
        """Regex matching runs of at least ``window`` characters from ``alphabet``."""
        return _run_pattern(self.alphabet, self.window)


def key_entropy_threshold(
    letters: int, window: int, false_negative_rate: float = 0.01
) -> float:
    """Return the entropy threshold that misses at most ``false_negative_rate`` of random keys.

    ``letters`` is the alphabet size and ``window`` is the key length.
    """

    def integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for first in range(1, min(total, max_part) + 1):
            yield from (
                (first, *rest) for rest in integer_partitions(total - first, first)
            )

    def entropy(counts: tuple[int, ...]) -> float:
        return (
            math.log2(window)
            - sum(count * math.log2(count) for count in counts) / window
        )

    def probability(counts: tuple[int, ...]) -> float:
        num_arrangements = math.factorial(window) // math.prod(
            map(math.factorial, (*counts, *Counter(counts).values()))
        )
        return num_arrangements * math.perm(letters, len(counts)) / letters**window

    sorted_counts = sorted(integer_partitions(window, window), key=entropy)
    cumulative_probs = accumulate(map(probability, sorted_counts))
    return next(
        entropy(counts)
        for counts, prob in zip(sorted_counts, cumulative_probs, strict=True)
        if prob > false_negative_rate
    )


CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=24, min_bits=4.0
    ),
)

# Each threshold is based on the smallest common alphabet within the class: single-case hex, base32 and base62.
FALLBACK_CLASSES = (
    CharacterClass(
        "entropy_hex", hexdigits, 16, key_entropy_threshold(letters=16, window=16)
    ),
    CharacterClass(
        "entropy_lower",
        ascii_lowercase + digits,
        16,
        key_entropy_threshold(letters=32, window=16),
    ),
    CharacterClass(
        "entropy_upper",
        ascii_uppercase + digits,
        16,
        key_entropy_threshold(letters=32, window=16),
    ),
    CharacterClass(
        "entropy_base64",
        CLASSES[1].alphabet,
        16,
        key_entropy_threshold(letters=62, window=16),
        min_breaks=3,
    ),
)

# Known high-entropy false positives, in order: plain numbers; words, paths and
# identifiers; UUIDs; integrity digests; placeholders; sequential characters.
ALLOW_LIST = (
    r"^[0-9_/+-]+(?:[eE][+-]?[0-9]{1,3})?$",
    r"^(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}(?![a-z])|[a-zA-Z]?[0-9]{1,4}+(?![a-zA-Z0-9]))[_/+-]*+|[_/+-])++$",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|x{6}",
    r"(?i)abcdefgh|0123456789",
)


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    fallback_classes: Sequence[CharacterClass] = FALLBACK_CLASSES,
) -> DataFrame:
    """Add or replace the ``secrets`` column with the (``kind``, ``start``, ``end``) spans detected in ``text``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by kind: ``PATTERNS`` first,
    then ``char_classes``. An assignment's span includes the variable name. Runs containing a match for an
    ``allow_list`` regex are exempt from entropy checks; the allow list does not apply to ``PATTERNS``.
    A run of ``fallback_classes`` characters is reported once, in full, under the first fallback class that
    detects a key in the part not matched by ``PATTERNS`` or ``char_classes``.
    Null or empty text produces no spans, and each row is scanned independently.
    """
    text = F.coalesce("text", F.lit(""))
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def make_entropy_predicate(
        char_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        def is_secret(run: Column) -> Column:
            has_enough_transitions = (
                F.regexp_count(run, F.lit(_CHAR_TRANSITION_PATTERN))
                >= char_class.min_breaks
                if char_class.min_breaks
                else F.lit(True)
            )
            return (
                ~run.rlike(allow_pattern)
                & has_enough_transitions
                & (max_window_entropy(run, char_class) >= char_class.min_bits - 1e-9)
            )

        return is_secret

    predicates = {
        "assign": lambda match: F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_CHARACTERS
    }
    predicates |= {
        char_class.kind: make_entropy_predicate(char_class)
        for char_class in char_classes
    }
    patterns = PATTERNS | {
        char_class.kind: char_class.pattern for char_class in char_classes
    }
    rules = [
        (pattern, predicates.get(kind, lambda _: F.lit(True)))
        for kind, pattern in patterns.items()
    ]

    def make_rank_fn(
        rank: int, predicate: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda match: F.when(predicate(match), rank)

    def get_first_fallback_rank(masked_run: Column) -> Column:
        hits = (
            F.exists(
                F.regexp_extract_all(masked_run, F.lit(char_class.pattern), 0),
                make_entropy_predicate(char_class),
            )
            for char_class in fallback_classes
        )
        return F.coalesce(
            *(F.when(hit, rank) for rank, hit in enumerate(hits, len(rules)))
        )

    def scan_with_fallbacks(run: Column) -> Column:
        masked_run = run
        for pattern, predicate in reversed(rules):
            masked_run = _mask_matches(masked_run, pattern, predicate)
        return F.when(
            ~run.rlike(allow_pattern), let(masked_run, get_first_fallback_rank)
        )

    spans_by_rule = [
        _find_match_spans(text, pattern, make_rank_fn(rank, predicate))
        for rank, (pattern, predicate) in enumerate(rules)
    ]
    if fallback_classes:
        fallback_pattern = _run_pattern(
            "".join(char_class.alphabet for char_class in fallback_classes),
            min(char_class.window for char_class in fallback_classes),
        )
        spans_by_rule.append(
            _find_match_spans(text, fallback_pattern, scan_with_fallbacks)
        )
    all_spans = F.concat(*spans_by_rule)

    def label_span(span: Column) -> Column:
        kind = F.lit(
            [*patterns, *(char_class.kind for char_class in fallback_classes)]
        )[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    # Exploding a one-element array stops the optimizer from repeating the scan for every reference to the column.
    return docs.withColumn(
        "secrets", F.explode(F.array(F.transform(F.sort_array(all_spans), label_span)))
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of ``char_class`` characters."""
    # The entropy of a window of w characters is log2(w) - mass / w, where mass sums c * log2(c) over their counts.
    mass_by_count = F.lit(
        [count * math.log2(max(count, 1)) for count in range(char_class.window + 2)]
    )

    def make_state(
        position: Column, counts: Column, mass: Column, min_mass: Column
    ) -> Column:
        return F.struct(
            position.alias("position"),
            counts.alias("counts"),
            mass.alias("mass"),
            min_mass.alias("least"),
        )

    def compute_max_entropy(letters: Column) -> Column:
        def advance_window(acc: Column, incoming: Column) -> Column:
            position, counts = acc["position"], acc["counts"]
            outgoing = F.coalesce(
                F.get(letters, position - char_class.window), F.lit(-1)
            )
            mass_added = (
                mass_by_count[counts[incoming] + 1] - mass_by_count[counts[incoming]]
            )
            mass_removed = F.when(
                outgoing >= 0,
                mass_by_count[counts[outgoing]] - mass_by_count[counts[outgoing] - 1],
            ).otherwise(0.0)
            mass = F.when(incoming == outgoing, acc["mass"]).otherwise(
                acc["mass"] + mass_added - mass_removed
            )
            updated_counts = let(
                outgoing,
                lambda out: F.transform(
                    counts,
                    lambda n, i: n
                    + (i == incoming).cast("int")
                    - (i == out).cast("int"),
                ),
            )
            return make_state(
                position + 1,
                updated_counts,
                mass,
                F.least(acc["least"], F.when(position + 1 >= char_class.window, mass)),
            )

        initial_state = make_state(
            F.lit(0),
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return (
            math.log2(char_class.window)
            - F.aggregate(letters, initial_state, advance_window)["least"]
            / char_class.window
        )

    return let(
        F.transform(
            F.split(run, ""),
            lambda char: F.position(char, F.lit(char_class.alphabet)) - 1,
        ),
        compute_max_entropy,
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    return (
        "["
        + "".join(f"\\x{{{ord(char):x}}}" for char in dict.fromkeys(alphabet))
        + f"]{{{min_length},}}"
    )


def _mask_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Replace each match that satisfies ``predicate`` with a space."""

    def mask(value: Column) -> Column:
        matches = F.regexp_extract_all(value, F.lit(pattern), 0)
        replacements = F.transform(
            matches, lambda match: F.when(predicate(match), " ").otherwise(match)
        )
        return F.array_join(
            F.zip_with(
                F.split(value, pattern),
                replacements,
                lambda gap, replacement: F.concat_ws("", gap, replacement),
            ),
            "",
        )

    return let(text, mask)


def _find_match_spans(
    text: Column, pattern: str, rank_fn: Callable[[Column], Column]
) -> Column:
    """Return spans of the leftmost matches with a non-null rank. Offsets are derived from match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def make_span(match: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                rank_fn(match).alias("rank"),
                end.alias("end"),
            )

        ranked_spans = F.filter(
            F.zip_with(matches, ends, make_span), lambda span: span["rank"].isNotNull()
        )
        return F.when(F.size(matches) > 0, ranked_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
