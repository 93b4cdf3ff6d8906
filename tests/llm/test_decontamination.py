import numpy as np

from featherlens.llm.decontamination import benchmark_matches, drop_contaminated, template_runs

#: Made-up questions.
ITEMS = [(1, "A train leaves the station where Anna waits at 40 km per hour and Anna boards it after 15 minutes of waiting"),
         (2, "Which of these planets has the largest number of known moons in our system"), (3, "too short"), (4, None)]
DOCS = [
    (1, "Intro text. " + ITEMS[0][1] + ". More text follows here.", "copy"),
    (2, "A train leaves the station where Bruno waits at 75 miles per hour and Bruno boards it after 20 hours of waiting", "new values"),
    (3, "A train leaves the station where Bruno waits at 75 km per hour and Clara boards it after 20 minutes of waiting", "two names"),
    (4, "A train leaves the station and nobody waits for anything in particular at this hour of the day", "other text"),
    (5, None, "null"), (6, "", "empty"), (None, ITEMS[1][1].upper(), "capitals"),
]


def test_finds_copies_and_new_values_but_no_other_text(spark, no_docs):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, coverage string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()}
    assert {(1, 1), (2, 1)} <= found and not found & {(4, 1), (5, 1), (6, 1)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {4, 5, 6} <= {r.doc_id for r in kept.collect()}
    assert benchmark_matches(no_docs, items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == len(DOCS)


def test_finds_half_an_item(spark):
    """Made-up texts around either half of a question, and one with short pieces of it."""
    words = ITEMS[0][1].split()
    docs = spark.createDataFrame([(1, "Some text before. " + " ".join(words[:14])), (2, " ".join(words[-14:]) + " and more"),
                                  (3, " ".join(words[:8]) + " but then " + " ".join(words[12:20]))], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == {(1, 1), (2, 1)}


#: Made-up questions whose copies have other names and numbers, also where a sentence starts.
TOM = "Tom has 5 apples. Tom eats 2 apples. How many apples does Tom have"
TRAIN = "A shop sells 40 loaves a day and each loaf costs 6 coins so how much does the shop earn in 7 days"


def test_finds_questions_with_other_names_and_numbers(spark):
    items = spark.createDataFrame([(1, TOM), (2, TRAIN)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, TOM.replace("Tom", "Sara")), (2, TRAIN.replace("40", "1,500").replace("6 ", "3.5 ")),
        (3, "Sara has a garden. Tom eats early. How many people does it take to pick apples in autumn"),
        (4, TRAIN.replace("loaves", "shoes").replace("loaf", "pair").replace("shop", "maker"))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == {(1, 1), (2, 2)}


def test_a_page_of_numbers_matches_no_other_numbers():
    numbers = " ".join(str(k) for k in range(4000)).encode()
    data = np.frombuffer(numbers + b"7 8 9 10 11 90 91 92", np.uint8)
    text, runs, values = template_runs(data, np.array([0, len(numbers), len(data)]))
    assert not values.any() and len(set(runs[text == 0])) == 3996
    assert len(set(runs[text == 0]) & set(runs[text == 1])) == 1
