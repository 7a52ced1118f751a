from pyspark.sql.functions import col

from riskloom.llm.chats import format_conversations, thread_messages
from riskloom.llm.quotes import extract_passages, strip_quotes
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import uses_python_worker, with_conflicting_columns
from tests.support import collect_by_key, values

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All chat turns in this file are synthetic test data.
THREAD = [
    (1, 0, "ann", "Shall we meet on Monday\nor on Tuesday?\n\nAnd where?"),
    (
        1,
        1,
        "bo",
        "On Friday, Ann wrote:\n> shall we  MEET on\n> Monday or on Tuesday?\nMonday.",
    ),
    (1, 2, "cy", "At the lake.\r\n\r\n>And where?"),
    (1, 3, "ann", "> > Shall we meet on Monday\n> Monday.\n\nFine by me."),
    (1, 4, "bo", "See you."),
    (1, 5, "cy", ">> At the lake.\n> a lost message\nBring a towel."),
    (2, 0, "dee", "> Later words.\nNot yet said."),
    (2, 1, "eli", "> At the lake.\nLater words."),
]


def test_threads_replies_under_quoted_messages(spark):
    threaded = thread_messages(create_local_df(spark, THREAD[::-1], SCHEMA))
    assert sorted(threaded.collect()) == [
        (1, 0, 0, 0, None, None, "ann", THREAD[0][3]),
        (1, 1, 1, 1, 0, 1, "bo", "Monday."),
        (1, 2, 2, 3, 1, 1, "ann", "Fine by me."),
        (1, 3, 3, 4, 3, None, "bo", "See you."),
        (1, 4, 1, 2, 0, 1, "cy", "At the lake."),
        (1, 5, 2, 5, 2, 2, "cy", "Bring a towel."),
        (2, 0, 0, 0, None, None, "dee", "Not yet said."),
        (2, 1, 1, 1, 0, None, "eli", "Later words."),
    ]
    transcripts = format_conversations(threaded, part_messages=4, template="%s: %s\n")
    parts = collect_by_key(transcripts, "conv_id", "part")
    assert parts.keys() == {(1, 0), (1, 1), (2, 0)}
    assert [message.turn for message in parts[1, 0].messages] == [0, 1, 3, 4]
    assert parts[1, 1].text == "cy: At the lake.\ncy: Bring a towel.\n"
    assert not uses_python_worker(transcripts)


def test_matches_quoted_sentence_to_source_paragraph_unless_too_short(spark):
    texts = [
        "Good news. The ferry runs again\nfrom next week on! Tickets cost more, though.",
        "I would rather take the bridge.",
        "> the ferry runs\n> again from next week on!\nAt last.",
        "> Good news.\nIs it?",
        "> Tickets cost more, though. A sentence from elsewhere.\nHow much?",
    ]
    rows = [(1, turn, "a", text) for turn, text in enumerate(texts)]
    threaded = thread_messages(create_local_df(spark, rows, SCHEMA)).orderBy("turn")
    links = threaded.select("reply_to", "quote_level").collect()
    assert links == [(None, None), (0, None), (0, 1), (2, None), (0, 1)]


def test_orders_conversation_too_large_for_a_single_row(spark):
    interleaved_threads = spark.range(20_000).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "'a' AS role",
        "printf('> m%d\nm%d', id - 2, id) AS text",
    )
    threaded = thread_messages(interleaved_threads).orderBy("position")
    assert values(threaded, "turn") == [0, *range(1, 20_000, 2), *range(2, 20_000, 2)]


def test_strip_quotes_removes_only_quoted_text(spark):
    cases = {
        None: "",
        "": "",
        "\n a > b \n\n\n": "\n a > b \n\n\n",
        "> all quoted": "",
        "He said:\nno quote follows": "He said:\nno quote follows",
        "one\n\n> quoted\n\ntwo": "one\n\ntwo",
        "```\n>>> 1 + 1\n```\n> quoted\nright": "```\n>>> 1 + 1\n```\nright",
        "> q\nown\n" * 30_000: "\n".join(["own"] * 30_000),
        ">" * 200_000 + "\nown": "own",
    }
    df = create_local_df(spark, enumerate(cases), "no int, text string").orderBy("no")
    parsed = df.select(
        strip_quotes(col("text")).alias("own"), extract_passages(col("text"))
    )
    assert values(parsed, "own") == list(cases.values())


def test_handles_nulls_duplicates_and_special_tokens(spark):
    rows = [
        (None, 0, None, "no id"),
        (None, None, "a", "no turn"),
        (None, 1, "b", None),
    ]
    rows += [(3, 0, "a", "twice <|im_end|>")] * 2 + [
        (4, 0, "a", "tied"),
        (4, 0, "b", "tied"),
    ]
    messages = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "node", "message", "position"
    )
    result = collect_by_key(format_conversations(thread_messages(messages)), "conv_id")
    assert [message.turn for message in result[None].messages] == [0, 1, None]
    assert result[None].text == (
        "<|im_start|>unknown\nno id<|im_end|>\n<|im_start|>a\nno turn<|im_end|>\n"
    )
    assert result[3].text == "<|im_start|>a\ntwice < |im_end|><|im_end|>\n"
    assert [message.position for message in result[4].messages] == [0, 1]


def test_empty_input_produces_no_transcripts(spark):
    assert format_conversations(
        thread_messages(create_local_df(spark, [], SCHEMA))
    ).isEmpty()
