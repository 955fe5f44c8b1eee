"""Parse and evaluate SPDX licence expressions, such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Zlib``."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Restriction score per licence family, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "bsd": 0.1,
    "bsl": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.6,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.8

# A WITH exception waives some of a licence's conditions, so it lowers the score.
_EXCEPTION_FACTOR = 0.5
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """The ``restriction`` score and ``licenses`` of an expression's least restrictive option."""

    restriction: float
    licenses: tuple[str, ...]


def tokenize_expression(text: str, position: int = 0) -> Iterator[str]:
    """Yield the tokens of the expression at ``position`` in lowercase text, ignoring trailing text."""
    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        depth += (token == "(") - (token == ")")
        if not expects_operand and (depth < 0 or token not in (*_PRECEDENCE, ")")):
            return
        expects_operand = token in (*_PRECEDENCE, "(")
        yield token


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm.

    Raises ``ValueError`` unless the tokens form exactly one valid expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in ["(", *tokens, ")"]:
        if expects_operand == (token in (*_PRECEDENCE, ")")) or (
            output and not operator_stack
        ):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while operator_stack[-1] != "(" and _PRECEDENCE[
                operator_stack[-1]
            ] >= _PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if token == ")":
                operator_stack.pop()
            else:
                operator_stack.append(token)
                expects_operand = True
    if operator_stack:
        raise ValueError("a parenthesis is not closed")
    for i, token in enumerate(output):
        if token == "with" and _PRECEDENCE.keys() & output[i - 2 : i]:
            raise ValueError("WITH joins one licence and one exception")
    return output


def extract_licenses(postfix: list[str]) -> list[str]:
    """Return the licence identifiers in a postfix expression, excluding WITH exceptions."""
    token_pairs = zip(postfix, [*postfix[1:], None])
    return [
        token
        for token, next_token in token_pairs
        if token not in _PRECEDENCE and next_token != "with"
    ]


def evaluate_postfix(postfix: list[str]) -> LicenseTerms:
    """Evaluate a postfix expression to its least restrictive terms.

    OR picks the less restrictive operand, AND requires both, and WITH discounts a licence's score.
    """
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(LicenseTerms(get_restriction_score(token), (token,)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            stack.append(min(left, right))
        elif token == "and":
            combined_licenses = tuple(sorted({*left.licenses, *right.licenses}))
            stack.append(
                LicenseTerms(
                    max(left.restriction, right.restriction), combined_licenses
                )
            )
        else:
            license_with_exception = f"{left.licenses[0]} with {right.licenses[0]}"
            stack.append(
                LicenseTerms(
                    left.restriction * _EXCEPTION_FACTOR, (license_with_exception,)
                )
            )
    return stack.pop()


def get_restriction_score(identifier: str) -> float:
    """Return the score of the most specific licence family matching a lowercase identifier."""
    normalized_id = f"{identifier.rstrip('+')}-"
    families = [
        name for name in RESTRICTION_SCORES if normalized_id.startswith(f"{name}-")
    ]
    return (
        RESTRICTION_SCORES[max(families, key=len)] if families else UNKNOWN_RESTRICTION
    )
