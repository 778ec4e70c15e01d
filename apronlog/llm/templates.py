"""A small sandboxed chat template language, compiled to Python closures.

    {{ expression }}                              write a value
    {% for message in messages %}...{% endfor %}  once per template, at its top level
    {% if a %}...{% elif b %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}        include the block's output in the loss mask
    {% set name = constant %}    {# comment #}    a dash, as in {%- or -%}, trims whitespace

Expressions use Python syntax. They may use literals, parameters, ``message.role`` and ``.text``,
``loop.index``, ``.index0``, ``.first``, ``.last`` and ``.length``, comparisons, ``+ - %``, ``and or not``,
``a if b else c`` and a few string methods. Nothing is passed to ``eval``, and any other name, attribute
or syntax is rejected, so a template cannot access Python objects and its length bounds its running time.

Compilation has three passes: parsing, constant folding and closure generation.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


class Turn(NamedTuple):
    role: str
    text: str
    position: int
    n_turns: int


@dataclass
class Output:
    """A buffer of rendered text and its loss mask spans, measured in code points."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    path: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Write:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class Branch:
    test: "Expression"
    then: list
    otherwise: list


@dataclass(frozen=True)
class Generation:
    body: list


@dataclass(frozen=True)
class Loop:
    variable: str
    body: list


Expression = Constant | Name | Apply | Conditional
Statement = Write | Assign | Branch | Generation | Loop
Renderer = Callable[[Turn | None, Output], None]

_TAG_PATTERN = re.compile(
    r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}|\{#(-?)(.*?)(-?)#\}", re.DOTALL
)
_MAX_CONSTANT_LENGTH = 1 << 20
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Integers only: on a string, % would apply formatting with an unbounded field width.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}
_METHODS = {
    name: getattr(str, name)
    for name in (
        "strip",
        "lstrip",
        "rstrip",
        "lower",
        "upper",
        "title",
        "capitalize",
        "startswith",
        "endswith",
    )
}
_FIELDS: dict[str, Callable[[Turn], Any]] = {
    "message.role": lambda turn: turn.role,
    "message.text": lambda turn: turn.text,
    "loop.index": lambda turn: turn.position + 1,
    "loop.index0": lambda turn: turn.position,
    "loop.first": lambda turn: turn.position == 0,
    "loop.last": lambda turn: turn.position == turn.n_turns - 1,
    "loop.length": lambda turn: turn.n_turns,
}


def parse(source: str) -> list[Statement]:
    """Parse a template into a syntax tree."""
    return _parse_block(_tokenize(source), ())[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, content)`` tokens, where kind is ``text``, ``write`` or a tag keyword prefixed with ``%``."""
    position, trim_leading = 0, ""
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        trim_before, content, trim_after = (
            (group for group in tag.groups() if group is not None)
            if tag
            else ("", "", "")
        )
        text = text.lstrip() if trim_leading else text
        yield "text", text.rstrip() if trim_before else text
        if tag:
            position, trim_leading = tag.end(), trim_after
            if tag[0].startswith("{{"):
                yield "write", content
            elif tag[0].startswith("{%"):
                keyword, argument = re.fullmatch(
                    r"\s*(\w*)(.*)", content, re.DOTALL
                ).groups()
                yield f"%{keyword}", argument.strip()


def _parse_block(
    tokens: Iterator[tuple[str, str]], end_tags: tuple[str, ...]
) -> tuple[list[Statement], str, str]:
    """Parse up to one of ``end_tags`` and return the statements, the matched tag and its argument."""
    body = []
    for kind, argument in tokens:
        if kind in end_tags:
            return body, kind, argument
        if kind == "text":
            body.append(Write(Constant(argument)))
        elif kind == "write":
            body.append(Write(_parse_expression(argument)))
        elif kind == "%if":
            body.append(_parse_branch(argument, tokens))
        elif kind == "%generation":
            body.append(Generation(_parse_block(tokens, ("%endgeneration",))[0]))
        elif kind == "%for" and (
            tag_match := re.fullmatch(r"(\w+)\s+in\s+messages", argument)
        ):
            body.append(Loop(tag_match[1], _parse_block(tokens, ("%endfor",))[0]))
        elif kind == "%set" and (
            tag_match := re.fullmatch(r"(\w+)\s*=(.*)", argument, re.DOTALL)
        ):
            body.append(Assign(tag_match[1], _parse_expression(tag_match[2])))
        else:
            raise TemplateError(f"unexpected tag {{{kind} {argument} %}}")
    if end_tags:
        raise TemplateError(f"{{{end_tags[-1]} %}} is missing")
    return body, "", ""


def _parse_branch(test: str, tokens: Iterator[tuple[str, str]]) -> Branch:
    then, end_tag, argument = _parse_block(tokens, ("%elif", "%else", "%endif"))
    if end_tag == "%elif":
        otherwise = [_parse_branch(argument, tokens)]
    else:
        otherwise = _parse_block(tokens, ("%endif",))[0] if end_tag == "%else" else []
    return Branch(_parse_expression(test), then, otherwise)


def _parse_expression(source: str) -> Expression:
    try:
        return _translate_ast(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source!r} is not an expression") from error


def _translate_ast(node: ast.expr) -> Expression:
    """Convert a Python AST node to a template expression, rejecting syntax that the sandbox does not allow."""
    match node:
        case ast.Constant(value=str() | int() as value):
            return Constant(value)
        case ast.Name(id=name):
            return Name(name)
        case ast.Attribute(value=ast.Name(id=name), attr=attribute):
            return Name(f"{name}.{attribute}")
        case ast.Tuple(elts=items) | ast.List(elts=items):
            return Apply(lambda *values: values, tuple(map(_translate_ast, items)))
        case ast.UnaryOp(op=op, operand=value) if type(op) in _OPERATORS:
            return Apply(_OPERATORS[type(op)], (_translate_ast(value),))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return Apply(
                _OPERATORS[type(op)], (_translate_ast(left), _translate_ast(right))
            )
        case ast.Call(
            func=ast.Attribute(value=value, attr=method), args=arguments, keywords=[]
        ) if (method in _METHODS):
            return Apply(
                _METHODS[method], tuple(map(_translate_ast, [value, *arguments]))
            )
        case ast.IfExp(test, then, otherwise):
            return Conditional(
                _translate_ast(test), _translate_ast(then), _translate_ast(otherwise)
            )
        case ast.BoolOp(op=op, values=[first, *remaining]):
            first = _translate_ast(first)
            rest = _translate_ast(
                ast.BoolOp(op, remaining) if remaining[1:] else remaining[0]
            )
            return (
                Conditional(first, rest, first)
                if isinstance(op, ast.And)
                else Conditional(first, first, rest)
            )
    raise TemplateError(f"{ast.unparse(node)!r} is not allowed in a template")


def fold_constants(
    body: list[Statement], parameters: Mapping[str, Any]
) -> list[Statement]:
    """Evaluate message-independent expressions, eliminate dead branches and merge adjacent literals."""
    scope = {
        name: Constant(value)
        for name, value in {"true": True, "false": False, **parameters}.items()
    }
    return _fold_block(body, scope)


def _fold_block(body: list[Statement], scope: dict[str, Expression]) -> list[Statement]:
    folded = []
    for statement in (
        part for original in body for part in _fold_statement(original, scope)
    ):
        match folded[-1:], statement:
            case _, Write(Constant("")):
                pass
            case [Write(Constant(previous_text))], Write(Constant(text)):
                folded[-1] = Write(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return folded


def _fold_statement(
    statement: Statement, scope: dict[str, Expression]
) -> list[Statement]:
    match statement:
        case Write(value):
            return _split_into_writes(_fold_expression(value, scope))
        case Assign(name, value):
            scope[name] = _fold_expression(value, scope)
            if not isinstance(scope[name], Constant):
                raise TemplateError(f"{name} must be set to a constant")
            return []
        case Branch(test, then, otherwise):
            if isinstance(test := _fold_expression(test, scope), Constant):
                return _fold_block(then if test.value else otherwise, scope)
            return [
                Branch(
                    test,
                    _fold_block(then, dict(scope)),
                    _fold_block(otherwise, dict(scope)),
                )
            ]
        case Generation(body):
            return [Generation(_fold_block(body, scope))]
        case Loop(variable, body):
            loop_scope = {
                path.replace("message.", f"{variable}."): Name(path) for path in _FIELDS
            }
            return [Loop("message", _fold_block(body, {**scope, **loop_scope}))]


def _fold_expression(node: Expression, scope: Mapping[str, Expression]) -> Expression:
    match node:
        case Name(path):
            if path not in scope:
                raise TemplateError(f"{path} is not known here")
            return scope[path]
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_expression(test, scope), Constant):
                return _fold_expression(then if test.value else otherwise, scope)
            return Conditional(
                test, _fold_expression(then, scope), _fold_expression(otherwise, scope)
            )
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, scope) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                value = function(*(argument.value for argument in arguments))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(str(error)) from error
            if (
                isinstance(value, str | tuple)
                and len(str(value)) > _MAX_CONSTANT_LENGTH
            ):
                raise TemplateError("a constant is too long")
            return Constant(value)
    return node


def _split_into_writes(expression: Expression) -> list[Statement]:
    """Split an expression into writes, separating template literals from text that must be escaped."""
    match expression:
        case Constant(constant):
            return [Write(Constant(str(constant)))]
        case Conditional(test, then, otherwise):
            return [
                Branch(test, _split_into_writes(then), _split_into_writes(otherwise))
            ]
        case Apply(operator.add, (left, right)) if _is_text(expression):
            return _split_into_writes(left) + _split_into_writes(right)
    return [Write(expression)]


def _is_text(expression: Expression) -> bool:
    match expression:
        case Constant(str()) | Name("message.role" | "message.text"):
            return True
        case Apply(operator.add, (left, right)) | Conditional(_, left, right):
            return _is_text(left) or _is_text(right)
    return False


def compile_renderer(
    body: list[Statement], escape: Callable[[str], str], masked: bool = False
) -> Renderer:
    """Compile constant-folded statements into a render function that applies ``escape`` to non-literal output."""
    renderers = [_compile_statement(statement, escape, masked) for statement in body]
    if len(renderers) == 1:
        return renderers[0]

    def render_all(turn: Turn | None, output: Output) -> None:
        for render in renderers:
            render(turn, output)

    return render_all


def _compile_statement(
    statement: Statement, escape: Callable[[str], str], masked: bool
) -> Renderer:
    match statement:
        case Write(Constant(text)):
            return lambda turn, output: output.write(text)
        case Write(value):
            evaluate = _compile_expression(value)
            return lambda turn, output: output.write(escape(str(evaluate(turn))))
        case Branch(test, then, otherwise):
            test_fn, then_fn, else_fn = _compile_expression(test), *(
                compile_renderer(block, escape, masked) for block in (then, otherwise)
            )
            return lambda turn, output: (then_fn if test_fn(turn) else else_fn)(
                turn, output
            )
        case Generation(body) if not masked:
            render = compile_renderer(body, escape, masked=True)

            def render_masked(turn: Turn | None, output: Output) -> None:
                start = output.length
                render(turn, output)
                output.loss_spans.append((start, output.length))

            return render_masked
    raise TemplateError(
        "a loop must stand at the top level, and a generation block outside any other"
    )


def _compile_expression(node: Expression) -> Callable[[Turn], Any]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Name(path):
            return _FIELDS[path]
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda turn: then_fn(turn) if test_fn(turn) else else_fn(turn)
        case Apply(function, arguments):
            argument_fns = [_compile_expression(argument) for argument in arguments]
            return lambda turn: function(
                *[argument_fn(turn) for argument_fn in argument_fns]
            )
