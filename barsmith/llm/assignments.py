"""Extract name-literal pairs from source code and configuration files, with constant propagation.

A single lenient lexer handles the common syntaxes, because a corpus mixes them and embeds them in prose:

    name = "a" + other      name: value           "name": "value"        name := `value`
    name: str = "value"     conf["name"] = ...    export NAME=${OTHER}   --name=value
    set("name", "value")    #define NAME "value"  <name>value</name>     key="name" value="value"
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Values with more literals are not stored as constants, so long chains of `a = a + ...` parse in linear time.
MAX_CONSTANT_LITERALS = 64

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      \#define [ \t]+ (?P<macro>\w+) [ \t]+
    | < (?P<element>{_NAME}) > (?=[^<\s]++</)
    | \b(?:key|name) = ["'] (?P<attribute>{_NAME}) ["'] \s+ value =
    | \( [ \t]* ["'] (?P<argument>{_NAME}) ["'] [ \t]* , [ \t]* (?=["'])
    | (?<![\w.-]) -*+ (?P<variable>{_NAME}) ["']? \]? [ \t]*+
      (?: :[ \t]*+ [&\w.\[\]]++ [ \t]++ =(?!=) | := | => | =(?!=) | :(?![:/]) ) [ \t]*
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
      (?:\(\s*)? [bBfFrRuU@]{0,2}
      (?: \"\"\"(?P<block>[\s\S]*?)\"\"\" | '''(?P<single_block>[\s\S]*?)'''
        | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<backtick>[^`]*+)` )
    | (?P<call>[\w.:]++) (?=[(\[])
    | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])++)
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"[ \t]*(?:\+|\.\.?|\|\|)\s*|[ \t]*(?:\\\n[ \t]*)?(?=[\"'])"
)
_REFERENCE = re.compile(r"[$#%]?\{(\w+)\}|\$(\w+)|%\((\w+)\)s")
_QUALIFIER = re.compile(r"^(?:\$|self\.|this\.)")


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


# The value of an expression: the distinct literals it concatenates.
Value = tuple[Literal, ...]


def parse_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield (name, value) for each constant assignment in source order. References resolve to the latest value."""
    if any(marker in text for marker in ("=", ":", "(", "</", "#define")):
        yield from _parse_assignments(text, 0, len(text), {})


def _parse_assignments(
    text: str, position: int, stop: int, constants: dict[str, Value]
) -> Iterator[tuple[str, Value]]:
    while target := _TARGET.search(text, position, stop):
        name = _QUALIFIER.sub("", target[target.lastgroup])
        value, position = _parse_expression(text, target.end(), stop, constants)
        constants[name] = value if len(value) <= MAX_CONSTANT_LITERALS else ()
        if value:
            yield name, value
        # A quoted literal, such as a connection string, may contain nested assignments.
        for literal in value:
            if literal.quoted and literal.start >= target.end():
                yield from _parse_assignments(
                    text, literal.start, literal.end, constants
                )


def _parse_expression(
    text: str, position: int, stop: int, constants: dict[str, Value]
) -> tuple[Value, int]:
    """Constant-fold a concatenation, stopping at the first operand that is not a literal or a known constant."""
    literals, end = [], position
    while operand := _OPERAND.match(text, position, stop):
        kind = operand.lastgroup
        resolved = _resolve_constants(operand[0], constants) if kind == "bare" else []
        if (
            kind == "bare"
            and not resolved
            and (literals or _starts_assignment(operand))
        ):
            break
        end = operand.end()
        if kind == "call":
            break
        literals += resolved or _interpolate_constants(
            text, Literal(*operand.span(kind), kind != "bare"), constants
        )
        if not (operator := _CONCAT_OPERATOR.match(text, end, stop)):
            break
        position = operator.end()
    return tuple(dict.fromkeys(literals)), end


def _starts_assignment(token: re.Match) -> bool:
    """Return whether a bare token after a label starts a new assignment, like `pwd` in `note: pwd="..."`."""
    after_label = token.string[max(token.start() - 2, 0) : token.start()] == ": "
    target = after_label and _TARGET.match(token.string, token.start(), token.endpos)
    return bool(target and _OPERAND.match(token.string, target.end(), token.endpos))


def _resolve_constants(token: str, constants: dict[str, Value]) -> list[Literal]:
    """Resolve `a` or `a+b` to its literals. Return an empty list if any name is unknown."""
    values = [constants.get(_QUALIFIER.sub("", name)) for name in token.split("+")]
    return [literal for value in values for literal in value] if all(values) else []


def _interpolate_constants(
    text: str, template: Literal, constants: dict[str, Value]
) -> list[Literal]:
    """Split a literal at references to known constants and substitute their values."""
    literals, remainder = [], template
    for reference in _REFERENCE.finditer(text, template.start, template.end):
        if resolved := constants.get(reference[reference.lastindex]):
            literals += [remainder._replace(end=reference.start()), *resolved]
            remainder = remainder._replace(start=reference.end())
    return [
        literal for literal in (*literals, remainder) if literal.start < literal.end
    ]
