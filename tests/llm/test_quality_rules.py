from callcorpus.llm.quality_rules import RULES, Text, judge_documents


def repeat_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 3)}
    return len(inside)


def test_counts_and_verdicts(spark):
    # Texts made up for the test: sound prose, junk of several kinds, and odd ones.
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} of" for i in range(60))
    texts = {1: prose, 2: None, 3: "", 4: " \n\t ", 5: "the same few words " * 40, 6: prose.replace(" ", "### "),
             7: prose.upper(), 8: prose.replace(" ", " | "), 9: "a b a b a b\n\nx\nx\n \n \ny é\xa0z", 10: prose * 300,
             11: prose.replace(" ", "!! ")}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in judge_documents(df).collect()}
    assert set(got) == set(texts)
    assert [i for i, r in got.items() if r.kept] == [1]
    assert [i for i, r in sorted(got.items()) if r.base_failed] == [2, 3, 4, 5, 8, 9, 10]
    odd = got[9]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (10, 12, 0, 1, 6)
    assert got[8].n_symbols == 119 and got[6].rejected_by


def test_repeated_words_equal_brute_force():
    for text in ("a b c a b c", "a a a a", "a b c d", "a b c x a b c d b c d", "a b"):
        assert Text(text).n_repeat_words == repeat_words(text.split())


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string"), RULES).collect() == []
