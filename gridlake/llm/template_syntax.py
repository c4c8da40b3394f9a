"""Syntax and parser for the chat template language.

    {{ expression }}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}
    {# comment #}

A hyphen inside a delimiter, as in `{%-` or `-}}`, strips the adjacent whitespace. Expressions
support string and integer literals, variables, parentheses, the `OPERATORS`, `not`, and filters
such as `message.content | trim`. Function calls and attribute access are not supported: a dotted
name is parsed as a single identifier.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

# Ordered from lowest to highest precedence.
OPERATORS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~", "+", "-"),
    ("%",),
)
_NOT_PRECEDENCE = 2

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_CODE_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    "|".join(
        ["{#.*?#}", "{{" + _CODE_PATTERN + "}}", "{%" + _CODE_PATTERN + "%}", "{[{%#]"]
    ),
    re.S,
)
_NAME_PATTERN = r"[A-Za-z_][\w.]*"
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|{_NAME_PATTERN}|[0-9]+|[=!<>]=|\S", re.DOTALL
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    """A constant value that does not depend on the conversation."""

    value: object


@dataclass(frozen=True)
class Variable:
    """A variable reference, such as `eos_token` or `message.role`."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    function: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Output:
    """A statement that renders the value of an expression."""

    value: "Expression"


@dataclass(frozen=True)
class Branch:
    """An if/else statement."""

    condition: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class Loop:
    """A loop that runs its body for each message, binding the message to `variable`."""

    variable: str
    body: "Body"


@dataclass(frozen=True)
class Generation:
    """A block that marks its output as text the model is trained to generate."""

    body: "Body"


Expression = Constant | Variable | Apply
Statement = Output | Branch | Loop | Generation
Body = tuple[Statement, ...]


def parse(source: str) -> Body:
    """Parse a template into an abstract syntax tree."""
    body, _ = _parse_body(_tokenize(source), closers=())
    return body


def _tokenize(source: str) -> Iterator[str | deque[str]]:
    """Yield literal text and the tokens of each tag. Output tags start with the token `{{`."""
    position, strip_next = 0, False
    for tag in _TAG_PATTERN.finditer(source):
        if len(tag[0]) == 2:
            raise TemplateError(f"The tag at character {tag.start()} is not closed.")
        text = source[position : tag.start()]
        tag_content = tag[0][2:-2]
        text = text.lstrip() if strip_next else text
        yield text.rstrip() if tag_content.startswith("-") else text
        position = tag.end()
        strip_next = tag_content.endswith("-")

        tokens = _TOKEN_PATTERN.findall(tag_content.removeprefix("-").removesuffix("-"))
        if not tag[0].startswith("{#"):
            yield deque(["{{", *tokens] if tag[0].startswith("{{") else tokens)
    yield source[position:].lstrip() if strip_next else source[position:]


def _parse_body(
    segments: Iterator, closers: tuple[str, ...]
) -> tuple[Body, deque[str]]:
    """Parse until a tag starts with one of `closers`, and return the statements and that tag."""
    body = []
    for segment in segments:
        if isinstance(segment, str):
            body.append(Output(Constant(segment)))
        elif (
            segment
            and segment[0] in closers
            and (len(segment) == 1 or segment[0] == "elif")
        ):
            return tuple(body), segment
        else:
            body.append(_parse_statement(segment, segments))
    if closers:
        raise TemplateError(f"The template ends before {{% {closers[-1]} %}}.")
    return tuple(body), deque()


def _parse_statement(tokens: deque[str], segments: Iterator) -> Statement:
    match list(tokens):
        case ["{{", *value]:
            return Output(_parse_full_expression(deque(value)))
        case ["if", *condition]:
            return _parse_branch(deque(condition), segments)
        case ["for", variable, "in", "messages"] if variable.isidentifier():
            return Loop(variable, _parse_body(segments, ("endfor",))[0])
        case ["generation"]:
            return Generation(_parse_body(segments, ("endgeneration",))[0])
    raise TemplateError(f"Unexpected tag: {{% {' '.join(tokens)} %}}")


def _parse_branch(condition: deque[str], segments: Iterator) -> Branch:
    then_body, closing_tag = _parse_body(segments, ("elif", "else", "endif"))
    match closing_tag.popleft():
        case "elif":
            else_body = (_parse_branch(closing_tag, segments),)
        case "else":
            else_body, _ = _parse_body(segments, ("endif",))
        case _:
            else_body = ()
    return Branch(_parse_full_expression(condition), then_body, else_body)


def _parse_full_expression(tokens: deque[str]) -> Expression:
    expression = _parse_expression(tokens)
    if tokens:
        raise TemplateError(f"Unexpected {tokens[0]} in an expression.")
    return expression


def _parse_expression(tokens: deque[str], precedence: int = 0) -> Expression:
    if precedence == len(OPERATORS):
        value = _parse_operand(tokens)
        while _accept(tokens, "|"):
            value = Apply(f"| {_next_token(tokens)}", (value,))
        return value
    if precedence == _NOT_PRECEDENCE and _accept(tokens, "not"):
        return Apply("not", (_parse_expression(tokens, precedence),))
    value = _parse_expression(tokens, precedence + 1)
    while operator := _accept(tokens, *OPERATORS[precedence]):
        value = Apply(operator, (value, _parse_expression(tokens, precedence + 1)))
    return value


def _parse_operand(tokens: deque[str]) -> Expression:
    token = _next_token(tokens)
    if token == "(":
        value = _parse_expression(tokens)
        if _accept(tokens, ")"):
            return value
    elif re.fullmatch(_STRING_PATTERN, token, re.DOTALL):
        return Constant(
            re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1])
        )
    elif token.isdecimal():
        return Constant(int(token))
    elif re.fullmatch(_NAME_PATTERN, token):
        return Variable(token)
    raise TemplateError(f"Unexpected {token} in an expression.")


def _accept(tokens: deque[str], *expected: str) -> str | None:
    return tokens.popleft() if tokens and tokens[0] in expected else None


def _next_token(tokens: deque[str]) -> str:
    if not tokens:
        raise TemplateError("An expression ends too early.")
    return tokens.popleft()
