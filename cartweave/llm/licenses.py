"""Detect licence tags and notices in text and evaluate their combined restrictions.

A single Aho-Corasick pass over the normalized text finds all notice phrases and SPDX tags. The
matches are combined into a licence expression, which is parsed and evaluated. No shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from cartweave.llm.columns import apply_text_udf
from cartweave.llm.license_expressions import (
    evaluate_postfix,
    extract_licenses,
    tokenize_expression,
    to_postfix,
)

# Maps common licence notice phrases, as lowercase words, to licence labels.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "apache license": "apache",
    "apache license version 2 0": "apache-2.0",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"

# A word is a run of ASCII letters, digits and non-ASCII bytes.
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
)
# Matches the text between two alternative licences, e.g. "version 2, or (at your option) under the".
_LICENSE_CHOICE_PATTERN = re.compile(
    r" ((version|v?\d+) )*or ((at|your|option|under|the|terms|of|gnu|an?) )*"
)
_FINDING_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "expression": pa.string(),
        "restriction": pa.float64(),
        "to_obey": pa.list_(pa.string()),
    }
)


class _LicenseMention(NamedTuple):
    """A notice or tag at word index ``word``, spanning ``start:stop`` of the normalized text."""

    word: int
    start: int
    stop: int
    phrase: str
    tokens: list[str]


def scan_licenses(
    text: Column | str = "text", notices: Mapping[str, str] = NOTICES
) -> Column:
    """Scan each text in full and return a licence report as a struct column.

    ``findings`` lists every notice, including overlapping ones, and every licence in an SPDX tag,
    each with its starting ``word`` index (0-based, out of ``n_words``), ``phrase`` and ``label``.
    ``expression`` joins the most specific findings with "and", or with "or" where the text offers
    a choice. ``restriction`` is the lowest score (0 to 1) the expression allows, and ``to_obey``
    lists the licences required for that score, with ties broken alphabetically. A malformed tag
    counts as an unknown licence. Matching is case-insensitive for ASCII letters only.

    A text with no findings, including null or empty text, has a null expression and restriction 0.
    Only the text column is read.
    """
    return apply_text_udf(_make_scanner(notices), from_arrow_type(_REPORT_TYPE), text)


def _make_scanner(notices: Mapping[str, str]) -> Callable[[pa.Array], pa.Array]:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        pattern = _normalize_text(phrase.encode().lower())[0]
        automaton.add_word(pattern, (len(pattern), phrase, label))
    automaton.make_automaton()

    def scan_text(text: bytes) -> tuple:
        normalized_text, n_words = _normalize_text(text)
        mentions = list(_find_mentions(automaton, text, normalized_text))
        if not mentions:
            return n_words, [], None, 0.0, []
        findings = [
            (mention.word, mention.phrase, label)
            for mention in mentions
            for label in extract_licenses(to_postfix(mention.tokens))
        ]
        tokens = _combine_mentions(mentions, normalized_text)
        restriction, required_licenses = evaluate_postfix(to_postfix(tokens))
        return n_words, findings, " ".join(tokens), restriction, list(required_licenses)

    def scan_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [scan_text(text.lower()) for text in encoded_texts], _REPORT_TYPE
        )

    return scan_batch


def _normalize_text(text: bytes) -> tuple[str, int]:
    """Return the words delimited and padded by single spaces, along with the word count.

    The result is decoded as Latin-1 so that each byte maps to one character.
    """
    words = text.translate(_NON_WORD_TO_SPACE).split()
    return b" ".join([b"", *words, b""]).decode("latin-1"), len(words)


def _find_mentions(
    automaton: ahocorasick.Automaton, text: bytes, normalized_text: str
) -> Iterator[_LicenseMention]:
    """Yield licence mentions ordered by start offset, longest match first on ties."""
    matches = sorted(
        (end + 1 - length, -length, *rest)
        for end, (length, *rest) in automaton.iter(normalized_text)
    )
    has_tags = any(label is None for *_, label in matches)
    word_ends = (
        [match.end() for match in _WORD_PATTERN.finditer(text)] if has_tags else []
    )
    raw_text = text.decode("latin-1") if has_tags else ""
    word_index = prev_start = 0
    for start, negative_length, phrase, label in matches:
        word_index = word_index + normalized_text.count(" ", prev_start, start)
        prev_start = start
        stop = start - negative_length - 1
        tokens = [label]
        if label is None:
            tag_end = word_ends[word_index + len(SPDX_TAG.split()) - 1]
            tokens = list(
                tokenize_expression(
                    raw_text, tag_end + raw_text.startswith(":", tag_end)
                )
            )
            stop += len(_normalize_text(" ".join(tokens).encode())[0]) - 1
            tokens = tokens if _is_valid_expression(tokens) else [MALFORMED_TAG]
        yield _LicenseMention(word_index, start, stop, phrase, tokens)


def _is_valid_expression(tokens: list[str]) -> bool:
    try:
        to_postfix(tokens)
    except ValueError:
        return False
    return True


def _combine_mentions(
    mentions: list[_LicenseMention], normalized_text: str
) -> list[str]:
    """Combine mentions into the tokens of one expression, skipping any that start inside another."""
    clauses: list[list[tuple[str, ...]]] = []
    prev_stop = 0
    for mention in mentions:
        if mention.start >= prev_stop:
            if not (
                clauses
                and _LICENSE_CHOICE_PATTERN.fullmatch(
                    normalized_text, prev_stop, mention.start + 1
                )
            ):
                clauses.append([])
            clauses[-1].append(tuple(mention.tokens))
            prev_stop = mention.stop
    return list(
        _join_operands([_join_operands(choices, "or") for choices in clauses], "and")
    )


def _join_operands(operands: list[tuple[str, ...]], operator: str) -> tuple[str, ...]:
    first, *rest = dict.fromkeys(operands)
    if not rest:
        return first
    parenthesized = (
        operand if len(operand) == 1 else ("(", *operand, ")")
        for operand in (first, *rest)
    )
    return tuple(token for operand in parenthesized for token in (operator, *operand))[
        1:
    ]
