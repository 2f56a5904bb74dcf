"""Chat templates: conversations as one training text with a loss mask.

A template is text with tags. ``{{ value }}`` writes a value, ``{% for turn in turns %}``,
``{% if condition %}``, ``{% else %}`` and ``{% end %}`` control what is written, and
``{% generation %}`` to ``{% end %}`` marks what the model is trained to write. Values are names,
fields (``turn.role``), 'strings', ``+``, ``==``, ``!=`` and filters (``turn.text | escape``).
That is the whole language: a template cannot call functions or reach Python objects.

The compiler parses a template into a syntax tree, folds what is constant, and turns each
node into a Python closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks each turn. Inside texts every "<", ">" and "\" is escaped, so no text can hold a mark.
TURNS = ("{% for turn in turns %}<turn {{ turn.role | escape }}>"
         "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% end %}"
         "{% else %}{{ turn.text | escape }}{% end %}</turn>{% end %}")
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>")
_ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_ORIGINALS = {v: k for k, v in _ESCAPES.items()}


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lg]", lambda m: _ORIGINALS[m[0]], text)


FILTERS = {"escape": escape, "trim": str.strip, "upper": str.upper}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:('[^']*')|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|\+|\||\(|\)))")


class TemplateError(ValueError):
    """The template is not well formed."""


def parse_value(source: str) -> tuple:
    """The tree of an expression: (kind, parts...)."""
    tokens, at = [], 0
    while source[at:].strip():
        match = _TOKEN.match(source, at)
        if not match:
            raise TemplateError(f"cannot read {source[at:]!r}")
        tokens.append(match)
        at = match.end()
    tokens.reverse()

    def take(symbol: str) -> bool:
        return bool(tokens and tokens[-1][3] == symbol and tokens.pop())

    def single() -> tuple:
        if take("("):
            value = compared()
            if not take(")"):
                raise TemplateError(f"missing ) in {source!r}")
        elif tokens and not tokens[-1][3]:
            match = tokens.pop()
            value = ("constant", match[1][1:-1]) if match[1] else ("name", *match[2].split("."))
        else:
            raise TemplateError(f"missing value in {source!r}")
        while take("|"):
            name = tokens.pop()[2] if tokens else None
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = ("filter", name, value)
        return value

    def joined() -> tuple:
        value = single()
        while take("+"):
            value = ("+", value, single())
        return value

    def compared() -> tuple:
        value = joined()
        for symbol in ("==", "!="):
            if take(symbol):
                return (symbol, value, joined())
        return value

    value = compared()
    if tokens:
        raise TemplateError(f"unexpected {tokens[-1][0]!r} in {source!r}")
    return fold(value)


def fold(value: tuple) -> tuple:
    """Replaces an expression over constants by its value."""
    parts = [part for part in value[1:] if isinstance(part, tuple)]
    if parts and all(part[0] == "constant" for part in parts):
        return ("constant", compile_value(value)({}))
    return value


def compile_value(value: tuple) -> Callable[[dict], object]:
    kind, *parts = value
    if kind == "constant":
        return lambda names: parts[0]
    if kind == "name":
        def look_up(names: dict) -> object:
            found = names
            for part in parts:
                found = found.get(part) if isinstance(found, dict) else None
            return "" if found is None else found
        return look_up
    if kind == "filter":
        change, inner = FILTERS[parts[0]], compile_value(fold(parts[1]))
        return lambda names: change(str(inner(names)))
    left, right = (compile_value(fold(part)) for part in parts)
    if kind == "+":
        return lambda names: str(left(names)) + str(right(names))
    if kind == "==":
        return lambda names: left(names) == right(names)
    return lambda names: left(names) != right(names)


def parse(source: str) -> list[tuple]:
    """The tree of a template: a list of text, value, for, if and generation nodes."""
    root: list[tuple] = []
    open_nodes: list[tuple[tuple | None, list]] = [(None, root)]
    at = 0
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            open_nodes[-1][1].append(("text", source[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            value = parse_value(tag[1])
            open_nodes[-1][1].append(("text", str(value[1])) if value[0] == "constant" else ("value", value))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for" and (match := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
            node = ("for", match[1], parse_value(match[2]), [])
        elif word == "if":
            node = ("if", parse_value(rest), [], [])
        elif word == "generation":
            node = ("generation", [])
        elif word == "else" and open_nodes[-1][0] and open_nodes[-1][0][0] == "if":
            node = open_nodes.pop()[0]
            open_nodes.append((node, node[3]))
            continue
        elif word == "end" and len(open_nodes) > 1:
            open_nodes.pop()
            continue
        else:
            raise TemplateError(f"unexpected tag {tag[0]!r}")
        open_nodes[-1][1].append(node)
        open_nodes.append((node, node[2] if word == "if" else node[-1]))
    if len(open_nodes) > 1:
        raise TemplateError(f"{open_nodes[-1][0][0]!r} is never ended")
    if source[at:]:
        root.append(("text", source[at:]))
    return root


class _Output:
    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[int] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def compile_nodes(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    """One closure for a list of nodes; neighbouring texts and constant conditions are folded."""
    flat: list[tuple] = []
    for node in nodes:
        if node[0] == "if" and node[1][0] == "constant":
            flat += node[2] if node[1][1] else node[3]
        else:
            flat.append(node)
    steps = []
    for node in flat:
        if node[0] == "text" and steps and steps[-1][0] == "text":
            steps[-1] = ("text", steps[-1][1] + node[1])
        else:
            steps.append(node)
    run = [_compile_node(node) for node in steps]

    def write_all(names: dict, out: _Output) -> None:
        for step in run:
            step(names, out)
    return write_all


def _compile_node(node: tuple) -> Callable[[dict, _Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda names, out: out.write(node[1])
    if kind == "value":
        value = compile_value(node[1])
        return lambda names, out: out.write(str(value(names)))
    if kind == "for":
        items, body = compile_value(node[2]), compile_nodes(node[3])

        def loop(names: dict, out: _Output) -> None:
            for item in items(names) or ():
                body({**names, node[1]: item}, out)
        return loop
    if kind == "if":
        condition, yes, no = compile_value(node[1]), compile_nodes(node[2]), compile_nodes(node[3])
        return lambda names, out: (yes if condition(names) else no)(names, out)
    body = compile_nodes(node[1])

    def generation(names: dict, out: _Output) -> None:
        start = out.size
        body(names, out)
        out.spans += [start, out.size]
    return generation


def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[int]]]:
    """A function from turns to the text and its loss mask: start, end, start, end, ..."""
    write = compile_nodes(parse(source))

    def render(turns: list[dict]) -> tuple[str, list[int]]:
        out = _Output()
        write({"turns": turns}, out)
        return "".join(out.parts), out.spans
    return render


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` text and ``loss_spans`` in code points.

    Turns are ordered by turn, then role, then text; null roles and texts count as empty. A
    conversation becomes one text, so all its turns meet in one row.
    """
    compile_template(template)  # a faulty template fails here, not in a task

    @F.arrow_udf("struct<formatted string, loss_spans array<int>>")
    def rendered(conversations: pa.Array) -> pa.Array:
        render = compile_template(template)
        texts, spans = [], []
        for turns in conversations:
            text, span = render(turns.as_py())
            texts.append(text)
            spans.append(span)
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.int32()))], ["formatted", "loss_spans"])

    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", rendered("turns").alias("made")).select("conv_id", "made.*"))


def read_back(formatted: Column, loss_spans: Column) -> Column:
    """The turns (role, text) and the text under the loss mask, recovered from an output of the
    default template."""

    @F.arrow_udf("struct<turns array<struct<role string, text string>>, loss string>")
    def recovered(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns = [{"role": unescape(role), "text": unescape(said)} for role, said in _TURN.findall(text)]
            loss = "".join(unescape(text[a:b]) for a, b in zip(marks[::2], marks[1::2], strict=True))
            out.append({"turns": turns, "loss": loss})
        return pa.array(out, pa.struct([
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss", pa.string())]))

    return recovered(formatted, F.coalesce(loss_spans, F.array().cast("array<int>")))
