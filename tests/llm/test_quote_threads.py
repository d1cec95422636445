from ledgerflow.llm import quote_threads

# All messages are made up for the tests.
THREAD = [
    (1, 0, "user", "Shall we meet on Monday?\n\nOr is Tuesday better for you?"),
    (1, 1, "assistant", "I have time all week."),
    (1, 2, "user", "On Friday, Ann wrote:\n> Shall we meet\n> on monday\n\nMonday it is."),
    (1, 3, "assistant", ">> Or is Tuesday better for you?\n> I have time all week.\nTuesday then."),
    (1, 4, "user", "> Monday it is.\n> \n> Nobody wrote this.\nFine."),
    (1, 5, "user", "No quotes here, 3 > 2."),
]


def test_levels_and_intro_lines():
    own, quoted = quote_threads.passages("Hi\n\nOn Friday, Ann wrote:\n> > deep\n> > er\n>\n> one\n\nBye\n> two")
    assert own == "Hi\n\nBye"
    assert quoted == [(2, "deep\ner"), (1, "one"), (1, "two")]
    assert quote_threads.passages("a > b\n") == ("a > b", [])


def test_links_and_order(spark):
    rows = spark.createDataFrame(THREAD + [(2, 0, "user", "> I have time all week.\nOther conversation.")], "conv_id int, turn int, role string, text string")
    got = {(r.conv_id, r.turn): r for r in quote_threads.thread(rows.repartition(3)).collect()}
    assert {k: (r.n_quotes, r.n_linked, r.parent_turn, r.thread_turn) for k, r in got.items()} == {
        (1, 0): (0, 0, None, 0), (1, 1): (0, 0, None, 1), (1, 2): (1, 1, 0, 0), (1, 3): (2, 2, 1, 1),
        (1, 4): (2, 1, 2, 0), (1, 5): (0, 0, None, 5), (2, 0): (1, 0, None, 0),
    }
    assert got[1, 3].text == "Tuesday then." and got[1, 5].text == "No quotes here, 3 > 2."


def test_long_chain_and_odd_rows(spark):
    chain = [(1, i, "user", (f"> message number {i - 1}\n" if i else "") + f"message number {i}") for i in range(70)]
    odd = [(None, 0, "user", "> message number 3"), (1, None, None, "> message number 3"), (3, 0, "user", None), (1, 5, "user", "again"), (4, 1, "user", "> same"), (4, 1, "user", "same")]
    rows = spark.createDataFrame(chain + odd, "conv_id int, turn int, role string, text string")
    out = quote_threads.thread(rows).collect()
    assert len(out) == len(chain) + len(odd)
    assert {r.thread_turn for r in out if r.conv_id == 1 and r.turn is not None} == {0}
    assert all(r.parent_turn is None for r in out if r.conv_id != 1 or r.turn is None)
    assert quote_threads.thread(rows.limit(0)).count() == 0


def test_quoting_part_of_a_paragraph(spark):
    # Made-up messages.
    letter = "The boat leaves at nine. We should\nbe at the harbour an hour before\nthat, since parking takes long. Bring\nwarm clothes for all of us. Lunch is\non board."
    rows = [
        (1, 0, "user", letter), (1, 1, "user", "Something else entirely."),
        (1, 2, "user", "> be at the harbour an hour before\n> that, since parking takes long. Bring\nWill do."),
        (1, 3, "user", "> takes long. Bring warm\n> clothes for all of us. Lunch\nHow warm?"),
        (1, 4, "user", "> Lunch is on board.\nGood."), (1, 5, "user", "> Nobody wrote any of this. Lunch is.\nWhat?"),
    ]
    got = quote_threads.thread(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert {r.turn: (r.n_quotes, r.n_linked, r.parent_turn) for r in got} == {
        0: (0, 0, None), 1: (0, 0, None), 2: (1, 1, 0), 3: (1, 1, 0), 4: (1, 1, 0), 5: (1, 0, None)}


def test_quoting_short_sentences(spark):
    # Made-up messages.
    rows = [
        (1, 0, "user", "The train was late. See you Monday. Bring the keys. All is well. Thanks."), (1, 1, "user", "Fine by me."),
        (1, 2, "user", "> See you Monday.\nYes."), (1, 3, "user", "> See you Monday. Bring the keys.\nI will."),
        (1, 4, "user", "> Thanks. What is this sentence that nobody ever wrote?\nHm."),
    ]
    got = quote_threads.thread(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert {r.turn: (r.n_linked, r.parent_turn) for r in got} == {0: (0, None), 1: (0, None), 2: (1, 0), 3: (1, 0), 4: (0, None)}
