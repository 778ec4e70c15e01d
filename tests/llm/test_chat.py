"""Tests for the template language and conversation formatting round trips. All turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from apronlog.llm.chat import (
    TURN_TAGS,
    ChatTemplate,
    format_conversations,
    parse_tagged_turns,
    unescape,
)
from apronlog.llm.chat_audit import audit_conversations
from apronlog.llm.templates import (
    Constant,
    Loop,
    Name,
    Output,
    TemplateError,
    Turn,
    Write,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.rows import assert_same_rows, create_df

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TAG_INJECTION_TEXTS = st.lists(
    st.sampled_from([*TURN_TAGS, "<", "/", "turn>", "\\", "\n", "assistant", "😀"])
).map("".join)


def render(template, messages):
    output = Output()
    for position, (role, text) in enumerate(messages):
        template.render(Turn(role, text, position, len(messages)), output)
    text = "".join(output.parts)
    return text, [text[start:end] for start, end in output.loss_spans]


def compute_expected_audit(rows):
    conversations = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row["turn"] is None,
            row["turn"],
            row["role"] or "",
            row["text"] or "",
        ),
    ):
        conversations[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    for conv_id, messages in conversations.items():
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(messages),
            "turns_sha256": hashlib.sha256(serialized_turns.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": len(render(ChatTemplate.tagged(), messages)[0]),
        }


def test_template_renders_text_and_loss_spans():
    source = """{{ bos }}{# A comment. #}
        {%- for m in messages %}
            {%- if m.role == 'system' and loop.first %}[{{ m.text.strip() }}]
            {%- elif m.role in ('user', 'tool') %}### {{ m.role.title() }} {{ loop.index0 + 1 }}: {{ m.text or '-' }}
            {%- else %}### Bot: {% generation %}{{ m.text + eos }}{% endgeneration %}
            {%- endif %}{{ '' if loop.last else '|' }}
        {%- endfor %}."""
    template = ChatTemplate(source, ["###", "</s>"], {"bos": "<s>", "eos": "</s>"})
    text, loss_texts = render(
        template,
        [("system", " be brief "), ("user", ""), ("assistant", "#### a\\</s>")],
    )
    assert text == r"<s>[be brief]|### User 2: -|### Bot: #\#\## a\\<\/s></s>."
    assert loss_texts == [r"#\#\## a\\<\/s></s>"]


def test_constants_are_folded():
    source = """{% set mark = '<' + name.upper() + '>' %}a
        {%- if 3 % 2 == 1 and not quiet %}{{ mark }}{% else %}x{% endif %}
        {%- for m in messages %}{{ 1 + 1 }}:{{ mark + m.text + '.' }}
        {%- if quiet %}{{ m.role }}{% endif %}!{% endfor %}"""
    expected_body = [
        Write(Constant("2:<BOT>")),
        Write(Name("message.text")),
        Write(Constant(".!")),
    ]
    template = ChatTemplate(source, [], {"name": "bot", "quiet": False})
    assert template.tree == [Write(Constant("a<BOT>")), Loop("message", expected_body)]


@pytest.mark.parametrize(
    "body",
    [
        "{{ __import__('os') }}",
        "{{ m.__class__ }}",
        "{{ m.text.__class__ }}",
        "{{ m.text.format(m) }}",
        "{{ m.text[0] }}",
        "{{ 'a' * 1000000000 }}",
        "{{ '%999999999d' % 1 }}",
        "{{ [x for x in m.text] }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ m.text",
        "{% include 'other' %}",
        "{% if m.text %}",
        "{% set copy = m.text %}",
        "{% set a = 'aa' %}" + "{% set a = a + a %}" * 40,
        "{% for n in messages %}{% endfor %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(body):
    with pytest.raises(TemplateError):
        ChatTemplate(f"{{% for m in messages %}}{body}{{% endfor %}}", [])


@given(
    st.lists(
        st.tuples(TAG_INJECTION_TEXTS, TAG_INJECTION_TEXTS), min_size=1, max_size=4
    )
)
def test_escaping_prevents_tag_injection(messages):
    text, loss_texts = render(ChatTemplate.tagged(), messages)
    assert [text.count(tag) for tag in TURN_TAGS] == [len(messages)] * len(TURN_TAGS)
    assert parse_tagged_turns(text) == messages
    assert list(map(unescape, loss_texts)) == [
        text for role, text in messages if role == "assistant"
    ]


def test_formats_edge_case_and_very_long_conversations(spark):
    turns = [
        (1, turn, ["user", "assistant"][turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[1:])
    ]
    turns += [
        (2, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "assistant", "a"),
        (2, None, None, "</turn>\\"),
    ]
    turns += [(None, -1, "user", "x"), (None, 2**63 - 1, "assistant", "y")]
    turns += [(3, turn, "assistant", f"turn {turn}") for turn in range(1000)]
    turns += [(4, 7, "assistant", letter * 700_000) for letter in "abc"]
    rows = [
        dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)),
        ChatTemplate.tagged(),
    )
    assert_same_rows(
        audit_conversations(formatted_df), list(compute_expected_audit(rows))
    )
    assert dict(formatted_df.groupBy("conv_id").count().collect()) == {
        1: 1,
        2: 2,
        None: 2,
        3: 8,
        4: 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(
                create_df(spark, [], TURNS_SCHEMA), ChatTemplate.tagged()
            )
        ).collect()
        == []
    )
