"""URL filtering with allow and block glob rules, all evaluated in a single pass over each URL.

The rules compile to one Shift-And automaton (Baeza-Yates and Gonnet, 1992) whose states are bits
packed into 64-bit words. Each task runs the automaton vectorized over a batch of URLs, with no
backtracking, joins or shuffles.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import flatten_bytes
from ordermill.llm.frames import pack_columns, unpack_columns
from ordermill.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = r"(?s)\*\*|\\.|\[[^\]]+\]|."
_STATE_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SiteRule:
    """Matches ``host`` and its subdomains if the path starts with ``path``. Both are literal."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return "*." + re.sub(r"[*?[\\]", r"\\\g<0>", self.name) + "**"


@dataclass(frozen=True)
class GlobRule:
    """Matches ``glob`` against the entire canonical URL, prefixed with a dot.

    ``*`` matches any text without a slash, and ``**`` matches any text. ``?`` matches one non-slash
    character, ``[a-z.]`` is an ASCII character class, and a backslash escapes the next character.
    The leading dot lets ``*.example.org/**`` also match ``example.org`` itself.
    """

    verdict: str
    glob: str


# Hostname keywords that indicate gambling, pornography, pharmacy spam, advertising and link farms.
_UNWANTED_HOST_WORDS = (
    "casino poker bets betting adult porn xxx pills viagra ads adserver spam"
)
# Paths with no prose content: account pages, shopping carts and executables.
_UNWANTED_PATHS = (
    "**/login",
    "**/cart",
    "**/checkout",
    "**/wp-admin/**",
    "**/*.exe",
    "**/*.apk",
)
DEFAULT_GLOBS = (
    *[GlobRule(BLOCK, f"*[.-]{word}[.-]*/**") for word in _UNWANTED_HOST_WORDS.split()],
    *[GlobRule(BLOCK, glob) for glob in _UNWANTED_PATHS],
)


class GlobAutomaton:
    """Shift-And automaton in which each glob has a start bit and one bit per byte it must consume.

    An input byte advances a bit where ``_enter`` allows the transition, and keeps it set where
    ``_stay`` has a wildcard self-loop. Start bits have no incoming transitions, so state never
    carries over from one glob to the next.
    """

    def __init__(self, globs: Sequence[str]):
        states = [_states(glob) for glob in globs]
        sizes = np.array([len(glob_states) for glob_states in states], int)
        self._glob_of_bit = np.repeat(np.arange(len(globs)), sizes)
        n_words = len(self._glob_of_bit) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        for bit, (enter, stay) in enumerate(
            state for glob_states in states for state in glob_states
        ):
            self._enter[list(enter), bit // 64] |= np.uint64(1 << bit % 64)
            self._stay[list(stay), bit // 64] |= np.uint64(1 << bit % 64)
        ends = np.cumsum(sizes)
        for mask, bits in ((self._start, ends - sizes), (self._accept, ends - 1)):
            np.bitwise_or.at(
                mask, bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64)
            )

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each URL, or -1 if none does."""
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._start), 1)
        glob_indices = np.full(len(urls), -1, np.int32)
        for batch_start in range(0, len(urls), batch_size):
            accepted = (
                self._final_states(urls[batch_start : batch_start + batch_size])
                & self._accept
            )
            matched = np.flatnonzero(accepted.any(1))
            word_idx = (accepted[matched] != 0).argmax(1)
            bits = accepted[matched, word_idx]
            lowest_bit = np.bitwise_count(~bits & (bits - 1))
            glob_indices[batch_start + matched] = self._glob_of_bit[
                64 * word_idx + lowest_bit
            ]
        return glob_indices

    def _final_states(self, urls: pa.Array) -> np.ndarray:
        """Run the automaton and return the final state bits for each URL.

        URLs are processed in length order, so those with unread bytes are always the last rows.
        """
        data, offsets = flatten_bytes(urls)
        order = np.argsort(np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self._start, (len(order), 1))
        for step, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            symbols = data[starts[n_finished:] + step]
            active = states[n_finished:]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stay[symbols]
            active |= shifted & self._enter[symbols]
        return states[np.argsort(order)]


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    globs: Sequence[GlobRule] = DEFAULT_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, ``canonical_url``, ``rule``, ``glob`` and ``verdict``.

    The longest site rule matching the host and path before canonicalization sets the verdict and is
    reported as ``rule``; ties go to the first rule listed. Otherwise the verdict comes from the
    first of the ``globs`` that matches the canonical URL, falling back to ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Each row is classified
    independently on its full URL, so duplicate rows are preserved.
    """
    site_rules = sorted(site_rules, key=lambda rule: -len(rule.name))
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    df = pack_columns(pages, host=ascii_lower(host), path=path)
    df = df.withColumn("canonical_url", _canonicalize_url(F.col("host"), F.col("path")))
    matched = df.withColumns(
        {
            "site": _first_matching_glob(F.concat("host", "path"), site_rules),
            "pattern": _first_matching_glob(F.col("canonical_url"), globs),
        }
    )
    verdict = F.coalesce(
        _get_element([rule.verdict for rule in site_rules], "site"),
        _get_element([rule.verdict for rule in globs], "pattern"),
        F.lit(default),
    )
    output_columns = {
        "rule": _get_element([rule.name for rule in site_rules], "site"),
        "glob": _get_element([rule.glob for rule in globs], "pattern"),
        "verdict": verdict,
    }
    return unpack_columns(
        matched.withColumns(output_columns),
        "host",
        "path",
        "canonical_url",
        *output_columns,
    )


def _canonicalize_url(host: Column, path: Column) -> Column:
    """Build the canonical URL from a host and path.

    Strips user info, port and trailing dot from the host. Percent-decodes and lowercases the path,
    and removes empty or ``.`` segments.
    """
    host = F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    path = F.regexp_replace(
        F.concat(F.lit("/"), ascii_lower(decoded)), r"/\.?(?=/)", ""
    )
    return F.concat(host, path)


def _first_matching_glob(url: Column, rules: Sequence[SiteRule | GlobRule]) -> Column:
    automaton = GlobAutomaton([rule.glob for rule in rules])

    @F.arrow_udf("int")
    def first_match(urls: pa.Array) -> pa.Array:
        return pa.array(automaton.first_match(urls))

    return first_match(F.concat(F.lit("."), url))


def _get_element(values: list[str], index_column: str) -> Column:
    return F.get(F.lit(values).cast("array<string>"), index_column)


def _states(glob: str) -> list[tuple[set[int], set[int]]]:
    """Compile a glob into one (entry bytes, self-loop bytes) pair per state, start state first."""
    all_bytes, slash = set(range(256)), {ord("/")}
    continuation_bytes = set(range(0x80, 0xC0))
    states = [(set(), set())]
    for token in re.findall(_GLOB_TOKEN, glob):
        if token in ("*", "**"):
            states[-1][1].update(all_bytes if token == "**" else all_bytes - slash)
        elif token == "?":
            states.append(
                (all_bytes - slash - continuation_bytes, set(continuation_bytes))
            )
        elif token[0] == "[" and len(token) > 1:
            if not token.isascii():
                raise ValueError(f"A class may list only ASCII characters: {glob}")
            char_ranges = re.findall(r"(?s)(.)(?:-(.))?", token[1:-1])
            class_bytes = {
                byte
                for low, high in char_ranges
                for byte in range(ord(low), ord(high or low) + 1)
            }
            states.append((class_bytes, set()))
        else:
            states += [({byte}, set()) for byte in token[-1].encode()]
    return states
