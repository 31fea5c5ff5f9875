from lodestar.llm.decontaminate import find_items, slots_agree, template

ITEM = "A train leaves at 8 and Anna walks 12 km while the train waits 8 minutes before it goes on to Berlin."


def test_reworded_questions_are_found_if_their_slots_agree(spark):
    noise = " some other words stand around here . " * 5  # made-up filler
    same = ITEM.replace("8", "9").replace("Anna", "Peter").replace("12", "30").replace("km", "miles")
    clash = ITEM.replace("at 8", "at 7")  # one value of the item becomes two
    rows = [(1, noise + ITEM + noise), (2, noise + same), (3, clash), (4, noise), (5, None), (6, ""), (None, ITEM),
            (7, ITEM + " " + ITEM), (8, "the few words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, "the few words"), (None, ITEM)], "item_id bigint, text string")
    got = sorted((r.doc_id, r.item_id, r.reworded) for r in find_items(docs, items).collect())
    assert got == [(1, 10, False), (2, 10, True), (7, 10, False), (7, 10, False)]
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0


def test_templates():
    assert template("He saw Anna pay $5.")[0] == ["he", "saw", "<name>", "pay", "<num>"]
    assert template("It is 5 km.")[0] == ["it", "is", "<num>", "<unit>"]
    assert slots_agree(["8", "a", "8"], ["9", "b", "9"]) and not slots_agree(["8", "8"], ["9", "7"])


def holds(spark, item, texts):
    """The texts' ids in which the item is found."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return sorted(r.doc_id for r in find_items(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect())


def test_names_at_sentence_starts_can_change(spark):
    item = "Tom has 5 apples. Jane has 3 pears. Tom gives Jane 2 apples. How many apples has Tom?"
    other = item.replace("Tom", "Omar").replace("Jane", "Lucy")
    prices = "if apples cost $3, pears cost $4, plums cost $5 and figs cost $6 what do all of these cost?"
    assert holds(spark, item, [other, item, "Omar has 5 apples.", "Set by Ann Lee\n" + other]) == [0, 1, 3]
    split = "If apples cost $3. Pears cost $4. Plums cost $5. And figs cost $6. What do all of these cost?"
    assert holds(spark, prices, [split]) == [0]


def test_added_and_missing_words_do_not_split_an_item(spark):
    words = ITEM.split()
    added = " ".join(words[:10] + ["slowly"] + words[10:])
    missing = " ".join(words[:10] + words[11:])
    item = "When Anna buys 5 apples then Anna pays 3 dollars and when Tom sees Anna again Tom owes 7 pears."
    longer = item.replace("Anna", "Mary Ann").replace("Tom", "Van Dyke")
    assert holds(spark, ITEM, [added, missing, added + " " + missing, " ".join(words[10:] + words[:10])]) == [0, 1, 2, 2]
    assert holds(spark, item, [longer]) == [0]


def test_different_values_may_become_equal(spark):
    item = "She buys 3 apples and 5 pears at the market and then eats 3 of the apples on her way."
    both = item.replace("3", "4").replace("5", "4")
    clash = item.replace("3 apples", "6 apples")
    assert holds(spark, item, [both, clash]) == [0]


def test_rows_of_numbers_count_only_with_their_values(spark):
    item = "Add up " + " ".join(str(7 * k % 101) for k in range(40))  # made-up numbers
    table = " ".join(str(31 * k % 997) for k in range(2000))
    assert holds(spark, item, [table, table + " " + item + " " + table, "Add up the rest. " + table]) == [1]
