from __future__ import annotations

from edgepoint.llm.contamination import contaminated

ITEM = "A train leaves Paris with 120 people and the guard Mary counts 35 bags of 7 kg each before Mary reaches the old town of Lyon"


def leaks(spark, docs, items):
    found = contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    return {(r.doc_id, r.item_id): r.changed for r in found.collect()}


def test_copies_and_new_parameters_are_found(spark):
    other = ITEM.replace("120", "88").replace("Mary", "Anna").replace("35", "4").replace("Lyon", "Nice")
    mixed = ITEM.replace("guard Mary", "guard Anna")  # one name stands for two people
    docs = [(1, "Before it. " + ITEM + ". After it, more words follow here."), (2, other), (3, mixed), (4, "Nothing to see here at all"),
            (5, None), (6, ""), (7, ITEM.lower() + " " + ITEM), (None, ITEM), (8, " ".join(ITEM.split()[:12]))]
    assert leaks(spark, docs, [(1, ITEM), (2, None), (3, "too short"), (None, "x " * 9)]) == {(1, 1): False, (2, 1): True, (7, 1): False}


def test_names_and_capitals_anywhere(spark):
    question = "What is the boiling point of pure water?"
    people = "Ann has 5 km to go. Mary sees 3 birds in the old tree. Paul eats 9 plums every day"
    others = "Bob has 7 km to go. Rose sees 4 birds in the old tree. Carl eats 2 plums every day"
    docs = [(1, "1) " + question), (2, ITEM.lower()), (3, ITEM.upper()), (4, others), (5, "Bob has 7 km to go")]
    items = [(1, question), (2, ITEM), (3, people), (4, "Ann has 5 km to go")]
    assert leaks(spark, docs, items) == {(1, 1): False, (2, 2): False, (3, 2): False, (4, 3): True, (4, 4): True, (5, 4): True}


def test_one_inconsistent_slot_costs_its_windows_only(spark):
    item = ITEM + " where the river bends twice and all the passengers leave for a long walk along the green shore until late evening"
    assert leaks(spark, [(1, item.replace("guard Mary", "guard Anna"))], [(1, item)]) == {(1, 1): True}


def test_names_and_numbers_alone_are_no_leak(spark):
    title, numbers = "The Old Man And The Sea By Ernest Hemingway", "Sort these: 4, 9, 2, 7, 1, 8, 3"
    docs = [(1, "Annual Report Of The National Board For Public Health And Safety"), (2, "Totals: 12 40 7 9 3 11 26 5 8 13 2"),
            (3, "We read " + title.lower() + " twice"), (4, "sort these: 4, 9, 2, 7, 1, 8, 3"), (5, "Sort these: 5, 1, 6, 2, 9, 7, 4")]
    assert leaks(spark, docs, [(1, title), (2, numbers)]) == {(3, 1): False, (4, 2): False}


def test_short_items_are_found_whole(spark):
    docs = [(1, "Quiz. Who wrote Hamlet? Nobody knew."), (2, "Who wrote the play"), (3, "Yes it is"), (4, "He asked how far is Rome today")]
    assert leaks(spark, docs, [(1, "Who wrote Hamlet?"), (2, "Yes"), (3, "How far is Rome"), (4, ITEM)]) == {(1, 1): False, (4, 3): False}
