"""Compile chat templates by folding constants and converting the syntax tree into closures.

A template can access only its constants, a message's `role` and `content`, and `loop.index`,
`loop.index0`, `loop.length`, `loop.first` and `loop.last`. Names are resolved at compile time,
and no Python source is ever evaluated. All conversation data is escaped on output, so a message
cannot inject a fake turn.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from gridlake.llm.template_syntax import (
    Apply,
    Body,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Output,
    Statement,
    TemplateError,
    Variable,
    parse,
)

_FUNCTIONS = {
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda substring, text: str(substring) in str(text),
    "~": lambda left, right: f"{left}{right}",
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "| capitalize": lambda value: str(value).capitalize(),
    "| length": lambda value: len(str(value)),
    "| lower": lambda value: str(value).lower(),
    "| trim": lambda value: str(value).strip(),
    "| upper": lambda value: str(value).upper(),
}
_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS = ("index", "index0", "length", "first", "last")


@dataclass
class _RenderBuffer:
    """Accumulates the rendered text and the spans marked as generated."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


_Scope = Mapping[str, object]
_Renderer = Callable[[_Scope, _RenderBuffer], None]


class ChatTemplate:
    """A compiled template that exposes its constant-folded syntax tree as `tree`.

    The template must have exactly one top-level loop over the messages, which allows a long
    conversation to be rendered in chunks. Any `control_strings` in the messages are escaped.
    """

    def __init__(
        self, source: str, control_strings: Sequence[str], **constants: object
    ) -> None:
        bindings = {"true": True, "false": False, **constants}
        self.tree = fold_constants(
            parse(source), {name: Constant(value) for name, value in bindings.items()}
        )
        loop_indices = [
            i for i, statement in enumerate(self.tree) if isinstance(statement, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError("A template must loop over the messages exactly once.")
        escape, (loop_index,) = make_escaper(control_strings), loop_indices
        self._opening = _compile_body(self.tree[:loop_index], escape)
        self._turn = _compile_body(self.tree[loop_index].body, escape)
        self._closing = _compile_body(self.tree[loop_index + 1 :], escape)

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs, returning the text and each generated (start, end) span.

        `messages` may be a chunk starting at index `offset` in a conversation of `total` messages.
        Concatenating the rendered chunks gives the same text as rendering the whole conversation.
        """
        total = len(messages) if total is None else total
        buffer = _RenderBuffer()
        if offset == 0:
            self._opening({}, buffer)
        for index, message in enumerate(messages, offset):
            values = (*message, index + 1, index, total, index == 0, index + 1 == total)
            self._turn(dict(zip(_MESSAGE_FIELDS + _LOOP_FIELDS, values)), buffer)
        if offset + len(messages) == total:
            self._closing({}, buffer)
        return "".join(buffer.pieces), buffer.spans


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and control strings.

    It doubles backslashes and inserts one after the first character of each control string. A
    control string prefix at the end of the text is also escaped, as later output could complete it.
    """
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise TemplateError(
            "A control string needs two characters and may not hold a backslash."
        )
    alternatives = [r"\\"]
    for control in control_strings:
        truncated = (
            rf"{re.escape(control[1:end])}\Z" for end in range(1, len(control))
        )
        lookahead = "|".join([re.escape(control[1:]), *truncated])
        alternatives.append(f"{re.escape(control[0])}(?={lookahead})")
    pattern = re.compile("|".join(alternatives))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by a function from `make_escaper`."""
    return re.sub(r"\\(\\?)", r"\1", text)


def fold_constants(body: Body, bindings: Mapping[str, Expression]) -> Body:
    """Resolve `bindings`, evaluate constants, drop dead branches and merge adjacent literals."""
    folded = []
    for statement in (
        result for source in body for result in _fold_statement(source, bindings)
    ):
        match folded[-1:], statement:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(previous_text))], Output(Constant(text)):
                folded[-1] = Output(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(
    statement: Statement, bindings: Mapping[str, Expression]
) -> Iterator[Statement]:
    match statement:
        case Output(value):
            yield from map(Output, _flatten_concat(_fold_expression(value, bindings)))
        case Branch(condition, then, otherwise):
            branch = Branch(
                _fold_expression(condition, bindings),
                fold_constants(then, bindings),
                fold_constants(otherwise, bindings),
            )
            if isinstance(branch.condition, Constant):
                yield from branch.then if branch.condition.value else branch.otherwise
            else:
                yield branch
        case Loop(variable, body):
            message_vars = {
                f"{variable}.{name}": Variable(name) for name in _MESSAGE_FIELDS
            }
            loop_vars = {f"loop.{name}": Variable(name) for name in _LOOP_FIELDS}
            yield Loop(
                variable,
                fold_constants(body, {**bindings, **message_vars, **loop_vars}),
            )
        case Generation(body):
            yield Generation(fold_constants(body, bindings))


def _fold_expression(
    expression: Expression, bindings: Mapping[str, Expression]
) -> Expression:
    match expression:
        case Variable(name) if name in bindings:
            return bindings[name]
        case Apply("and" | "or" as function, operands):
            left, right = (_fold_expression(operand, bindings) for operand in operands)
            if not isinstance(left, Constant):
                return Apply(function, (left, right))
            return left if bool(left.value) == (function == "or") else right
        case Apply(function, operands) if function in _FUNCTIONS:
            operands = tuple(
                _fold_expression(operand, bindings) for operand in operands
            )
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(function, operands)
            try:
                return Constant(
                    _FUNCTIONS[function](*(operand.value for operand in operands))
                )
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"Cannot apply {function}: {error}") from error
        case Variable(name) | Apply(name):
            raise TemplateError(f"Templates cannot use {name}.")
    return expression


def _flatten_concat(value: Expression) -> list[Expression]:
    """Flatten a concatenation into its operands so that literals are written without escaping."""
    if isinstance(value, Constant):
        return [Constant(str(value.value))]
    if _contains_literal_text(value):
        return [part for operand in value.operands for part in _flatten_concat(operand)]
    return [value]


def _contains_literal_text(value: Expression) -> bool:
    match value:
        case Constant(str()):
            return True
        case Apply("~" | "+", operands):
            return any(map(_contains_literal_text, operands))
    return False


def _compile_body(
    body: Body, escape: Callable[[str], str], marked: bool = False
) -> _Renderer:
    renderers = [_compile_statement(statement, escape, marked) for statement in body]

    def render_body(scope: _Scope, buffer: _RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, buffer)

    return renderers[0] if len(renderers) == 1 else render_body


def _compile_statement(
    statement: Statement, escape: Callable[[str], str], marked: bool
) -> _Renderer:
    match statement:
        case Output(Constant(text)):
            return lambda scope, buffer: buffer.write(text)
        case Output(expression):
            evaluate = _compile_expression(expression)
            return lambda scope, buffer: buffer.write(escape(str(evaluate(scope))))
        case Branch(condition, then, otherwise):
            predicate = _compile_expression(condition)
            render_then = _compile_body(then, escape, marked)
            render_else = _compile_body(otherwise, escape, marked)
            return lambda scope, buffer: (
                render_then if predicate(scope) else render_else
            )(scope, buffer)
        case Generation(body) if not marked:
            render_body = _compile_body(body, escape, marked=True)

            def render_generation(scope: _Scope, buffer: _RenderBuffer) -> None:
                start = buffer.length
                render_body(scope, buffer)
                buffer.spans.append((start, buffer.length))

            return render_generation
    raise TemplateError(
        f"A {type(statement).__name__.lower()} block cannot stand here."
    )


def _compile_expression(expression: Expression) -> Callable[[_Scope], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
    operands = [_compile_expression(operand) for operand in expression.operands]
    match expression.function, operands:
        case "and", [left, right]:
            return lambda scope: left(scope) and right(scope)
        case "or", [left, right]:
            return lambda scope: left(scope) or right(scope)
    function = _FUNCTIONS[expression.function]
    return lambda scope: function(*(operand(scope) for operand in operands))
