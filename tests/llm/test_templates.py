"""Test the chat template compiler. The chat turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm.chat import (
    INSTRUCT_CONTROL_TOKENS,
    build_instruct_template,
    parse_instruct_turns,
)
from gridlake.llm.template_syntax import Constant, Loop, Output, TemplateError, Variable
from gridlake.llm.templates import ChatTemplate, unescape

TURNS = [("user", " Hi "), ("assistant", "<END>"), ("tool", "é")]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCT_CONTROL_TOKENS, *"\\<[/s>]\n😀", "INST]"])
).map("".join)


def message_loop_template(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.content | trim | lower }};", "hi;<\\end>;é;"),
        ("{{ m.role | capitalize + '<end>' }}", "User<end>Assistant<end>Tool<end>"),
        ("{{ loop.index0 + 1 ~ '/' ~ loop.length }} ", "1/3 2/3 3/3 "),
        ("{% if loop.first %}a{% elif not loop.last %}b{% else %}c{% endif %}", "abc"),
        ("{% if 's' in m.role and (loop.index % 2 == 0 or false) %}x{% endif %}", "x"),
        (
            "{{ loop.index0 and 5 % loop.index0 }}{{ loop.first or 5 % loop.index0 }}",
            "0True0011",
        ),
        ("{% if m.content | length >= 4 %}y{% endif %}", "yy"),
        (" \n {{- '}}\\n' -}} \n {# it's {{ nothing }} #}", "}}\n" * 3),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert ChatTemplate(message_loop_template(body), ["<end>"]).render(TURNS) == (
        expected,
        [],
    )


def test_constants_are_folded_and_dead_branches_dropped():
    source = "{{ bos }}{% if 1 + 1 == 2 %}A{% endif %}" + message_loop_template(
        "{% if verbose %}{{ m.role }}{% else %}{{ 'b' | upper ~ ':' ~ m.content }}{% endif %}"
    )
    assert ChatTemplate(source, [], bos="<s>", verbose=False).tree == (
        Output(Constant("<s>A")),
        Loop("m", (Output(Constant("B:")), Output(Variable("content")))),
    )


def test_constant_left_operand_short_circuits_at_compile_time():
    source = message_loop_template(
        "{% if prompt and loop.last %}>{% endif %}{{ prompt or m.role }}"
    )
    assert ChatTemplate(source, [], prompt=False).tree == (
        Loop("m", (Output(Variable("role")),)),
    )


@pytest.mark.parametrize(
    "source",
    [
        message_loop_template("{{ m.content.__class__ }}"),
        message_loop_template("{{ __import__('os') }}"),
        message_loop_template("{{ m['content'] }}"),
        message_loop_template("{{ m.content | eval }}"),
        message_loop_template("{{ '%9999999999s' % 1 }}"),
        message_loop_template("{% include 'secrets' %}"),
        message_loop_template("{{ m.role"),
        message_loop_template("{{ }}"),
        message_loop_template("{% if m.role %}"),
        message_loop_template(message_loop_template("")),
        message_loop_template(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        message_loop_template("") + "{{ m.role }}",
        message_loop_template("") * 2,
        "no loop",
    ],
)
def test_sandbox_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, [])


def test_adjacent_values_cannot_form_control_token():
    text, _ = ChatTemplate(
        message_loop_template("{{ m.role }}{{ m.content }}"), ["<end>"]
    ).render([("<e", "nd>")])
    assert text == "<\\end>"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        min_size=2,
    )
)
def test_adversarial_turns_round_trip_and_chunked_render_matches_full_render(turns):
    template = build_instruct_template(add_generation_prompt=True)
    text, spans = template.render(turns)
    assert list(parse_instruct_turns(text)) == turns
    replies = [content for role, content in turns if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == replies
    chunks = template.render(turns[:1], 0, len(turns)), template.render(
        turns[1:], 1, len(turns)
    )
    assert "".join(chunk for chunk, _ in chunks) == text
    assert text.endswith("[REPLY]")
