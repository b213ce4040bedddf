"""The corpus pipeline on a small table: what goes, what stays, and odd rows."""

import random

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts):
    return spark.createDataFrame([(n, text, "en", "web", len(text) if text is not None else None)
                                  for n, text in texts.items()], COLUMNS)


def made_up_texts():
    """Texts invented for the test, with abuse, a near copy and odd rows; and their labels."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("bar", "lim", "sor", "tun", "vek") for b in range(100)]
    texts = {n: " ".join(draw.choices(words, k=60)) for n in range(150)}
    toxic = {n for n in texts if n % 3 == 0}
    for n in toxic:
        texts[n] = texts[n].replace(" ", " rotten scoundrel ", 6)
    return texts | {200: texts[1] + " more", 201: None, 202: "", 203: "short"}, toxic


def test_rejects_toxic_texts_and_copies_and_keeps_the_rest(spark, scratch):
    texts, toxic = made_up_texts()
    frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, int(n in toxic)) for n in range(150)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    pieces = pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in pieces} == set(texts) - toxic - {200}
    filled = {}
    for row in pieces:
        filled[row.sequence_id] = filled.get(row.sequence_id, 0) + row.length
    assert max(filled.values()) <= 2048
    assert sum(filled.values()) == sum({row.doc_id: row.doc_tokens for row in pieces}.values())


def test_cuts_spare_other_texts_of_one_id_and_marks_that_were_there(spark):
    # The passages are made up for the test.
    first, second = (f"{word} keeper of the northern lighthouse wrote down each ship" for word in ("an old", "a new"))
    unique = " ".join(f"word{n}" for n in range(30))
    rows = [(1, first), (2, f"x\ufffdy {first}é z"), (2, unique), (2, None), (None, second), (3, f"é{second}"), (3, f"é{second}")]
    docs = spark.createDataFrame([(n, text, "en", "web", 0) for n, text in rows], COLUMNS)
    found = {(row.doc_id, row.text) for row in pipeline.cut_repeats(spark, docs, "").collect()}
    assert found == {(1, first), (2, "x\ufffdy é z"), (2, unique), (2, None), (3, "éa new"), (None, "")}


def test_empty_tables_give_no_sequences(spark, scratch):
    frame(spark, {}).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert pipeline.run(spark, scratch).count() == 0


def test_cuts_and_masks_change_only_what_they_name(spark):
    # The passage and the key are made up for the test.
    passage = "the keeper of the northern lighthouse wrote down every passing ship"
    docs = frame(spark, {1: f"é one. {passage}", 2: f"{passage} é two", 3: None, 4: "",
                         5: "api_key = Zx81mmPq72LkWv and more"})
    cut = {row.doc_id: (row.text, row.n_chars) for row in pipeline.cut_repeats(spark, docs, "").collect()}
    assert cut[1] == (f"é one. {passage}", 7 + len(passage)) and cut[2] == (" é two", 6)
    masked = pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    found = {row.doc_id: row.text for row in masked.collect()}
    assert found[5] == "api_key = [secret] and more" and found[2] == f"{passage} é two"
    assert found[3] is None and found[4] == ""


def test_masks_credentials_of_few_sources_and_keeps_copied_examples(spark):
    # Both values are made up for the test.
    example, own = "0123456789abcdef" * 2, "Zx81mmPq72LkWv"
    rows = [(n, f"sum {example} ok", "en", f"site{n}", 0) for n in range(3)]
    rows += [(3, f"sum {example} token={own}", "en", "site3", 0), (None, f"token={own}", "en", None, 0),
             (5, "clean", "en", "site3", 0)]
    masked = pipeline.mask_secrets(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {row.doc_id: row.text for row in masked} == {
        **{n: f"sum {example} ok" for n in range(3)}, 3: f"sum {example} token=[secret]",
        None: "token=[secret]", 5: "clean"}
    assert len(masked) == len(rows)


def test_near_copies_of_rows_without_or_with_repeated_ids(spark):
    one, two, three = (" ".join(f"{word}{n}" for n in range(40)) for word in ("oak", "elm", "fir"))
    rows = [(1, one), (1, one), (1, two), (2, two + " more"), (3, ""), (3, ""),
            (None, three), (None, three), (None, one), (None, None), (None, None)]
    docs = spark.createDataFrame([(n, text, "en", "web", 0) for n, text in rows], COLUMNS)
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((row.doc_id, row.text) for row in kept.collect()), key=str) == sorted(
        [(1, one), (1, two), (3, ""), (None, three), (None, None), (None, None)], key=str)
