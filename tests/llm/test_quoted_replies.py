from pitwall.llm.quoted_replies import conversations, quoted_passages

SCHEMA = "folder long, position long, role string, text string, extra int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)


def test_levels_and_passages(spark):
    # The messages are made up for the test.
    text = "> > oldest\n>> still\n> older\n\nmine\n>quoted  Again\nmine too"
    rows = quoted_passages(frame(spark, [(1, 1, "a", text)])).orderBy("passage").collect()
    assert [(r.level, r.text.strip()) for r in rows] == [(2, "oldest\nstill"), (1, "older"), (0, "mine"),
                                                         (1, "quoted  Again"), (0, "mine too")]


def test_replies_follow_what_they_quote(spark):
    # The messages are made up for the test.
    rows = [(1, 1, "ann", "Shall we meet?"),
            (1, 2, "bob", "Thanks"),
            (1, 3, "cy", "> shall  we MEET?\nYes, at noon."),
            (1, 4, "dee", "> Thanks\nWelcome.\n> Yes, at noon.\n>> Shall we meet?\nFine."),
            (1, 5, "eve", "> never said\nWhat?"),
            (1, 6, "bob", "Thanks"),
            (1, 7, "flo", "> Thanks\nFor what?"),
            (2, 1, "gil", "> Shall we meet?\nOther folder"),
            (None, 1, "hal", "Null folder"),
            (None, 2, "ida", "> Null folder\nanswer"),
            (3, 1, None, None), (3, 1, None, None), (3, None, "x", "y")]
    got = {(r.folder, r.position): (r.starts_at, r.depth, r.turn, r.answers, r.text.strip())
           for r in conversations(frame(spark, rows)).collect()}
    assert got == {
        (1, 1): (1, 0, 0, None, "Shall we meet?"), (1, 3): (1, 1, 1, 1, "Yes, at noon."), (1, 4): (1, 2, 2, 3, "Welcome.\nFine."),
        (1, 2): (2, 0, 0, None, "Thanks"), (1, 7): (2, 1, 1, 2, "For what?"), (1, 5): (5, 0, 0, None, "What?"),
        (1, 6): (6, 0, 0, None, "Thanks"), (2, 1): (1, 0, 0, None, "Other folder"),
        (None, 1): (1, 0, 0, None, "Null folder"), (None, 2): (1, 1, 1, 1, "answer"), (3, 1): (1, 0, 0, None, "")}


def test_deeper_quotes_tell_copies_apart_and_bridge_gaps(spark):
    # The messages are made up for the test.
    rows = [(1, 1, "ann", "Tea?"), (1, 2, "bob", "Coffee?"),
            (1, 3, "cy", "> Tea?\nYes"), (1, 4, "dee", "> Coffee?\nYes"),
            (1, 5, "ann", ">> Tea?\n> Yes\nWhen?"), (1, 6, "bob", ">> Coffee?\n> Yes\nWhen?"),
            (1, 7, "cy", ">>> Tea?\n>> Yes\n> When?\nNow"), (1, 8, "dee", ">>> Coffee?\n>> Yes\n> When?\nNow"),
            (1, 9, "eve", "> Coffee?\n"), (1, 10, "flo", ">> Coffee?\nAnyone?")]
    got = {r.position: r.answers for r in conversations(frame(spark, rows)).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 5, 8: 6, 9: 2, 10: 2}


def test_trimmed_and_interleaved_quotes(spark):
    # The messages are made up for the test.
    rows = [(1, 1, "ann", "Shall we meet?\nAnd where?\nI could cook."),
            (1, 2, "bob", "> And where?\nAt mine."),
            (1, 3, "cy", "> Shall we meet?\nYes.\n> And where?\n> I could cook.\nPlease do.")]
    got = {r.position: (r.answers, r.text.strip()) for r in conversations(frame(spark, rows)).collect()}
    assert got[2] == (1, "At mine.") and got[3] == (1, "Yes.\nPlease do.")


def test_long_chain_and_empty_table(spark):
    rows = [(1, i, "a", (f"> message {i - 1}\n" if i else "") + f"message {i}") for i in range(70)]
    got = sorted((r.position, r.starts_at, r.depth, r.turn) for r in conversations(frame(spark, rows)).collect())
    assert got == [(i, 0, i, i) for i in range(70)]
    assert conversations(frame(spark, rows).limit(0)).count() == 0
