"""Token alignment against merging each text's end offsets with Python sets."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from millrace.llm.alignment import align_tokens, weigh_links

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "Hello world", "Hello  world\n\tagain", "<|endoftext|> <s> </s>", "½ ﬁ naïve 🙂",
         "unbelievable " * 3000, "a" * 5000, "▁ is no space", "Hello world", "x\0y", "日本語のテキスト"]


def spelled(ids, tokenizer, model):
    if model is None:
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        letters = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
        return [bytes(letters[letter] for letter in tokenizer.id_to_token(number)) for number in ids]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
            for number in ids for piece in [model.id_to_piece(number)]]


def brute_force(texts):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows, made = [], Counter()
    for text in texts:
        one = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        two = model.encode(text) if text else []
        sides = []
        for ids, tokens in ((one, spelled(one, tokenizer, None)), (two, spelled(two, None, model))):
            place, ends = 0, {}
            for number, token in zip(ids, tokens, strict=True):
                place += len(token)
                ends[place] = number
            sides.append((b"".join(tokens), ends))
        if not text or any(whole != f" {text}".encode() for whole, _ in sides):
            rows.append((0, 0, [], ""))
            continue
        cuts = sorted(sides[0][1].keys() & sides[1][1].keys())
        groups, last = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(number) for end, number in ends.items() if last < end <= cut)
                                   for _, ends in sides) if len(cuts) < 200 else "")
            last = cut
        links = [(sides[0][1][cut], sides[1][1][cut]) for cut in cuts]
        made.update(links)
        rows.append((len(one), len(two), links, ";".join(groups)))
    most = Counter()
    for (_, two), count in made.items():
        most[two] = max(most[two], count)
    return [(one, two, len(links), groups, sum(made[link] == most[link[1]] for link in links),
             sum(made[link] for link in links)) for one, two, links, groups in rows]


@pytest.fixture(scope="module")
def aligned(spark):
    df = spark.createDataFrame([(n, text, n) for n, text in enumerate(TEXTS)],
                               "doc_id long, text string, links int")
    return align_tokens(df.repartition(3), BYTE_LEVEL, PIECES)


@pytest.mark.parametrize("common_pairs", [1 << 20, 5])
def test_equals_brute_force(aligned, common_pairs):
    found = sorted(weigh_links(aligned, common_pairs).collect())
    for row, wanted in zip(found, brute_force(TEXTS), strict=True):
        groups = row.groups if row.n_groups < 200 else ";" * (row.n_groups - 1)
        assert (row.n_a, row.n_b, row.n_groups, groups, row.n_best, row.count_sum) == wanted


def test_rows_of_one_id_stay_apart(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (1, None)], "doc_id long, text string")
    found = weigh_links(align_tokens(df, BYTE_LEVEL, PIECES), 1).collect()
    assert sorted((row.doc_id or 0, row.n_groups, row.count_sum) for row in found) == [
        (0, 1, 1), (1, 0, 0), (1, 2, 4), (1, 2, 4)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(align_tokens(df, BYTE_LEVEL, PIECES)).count() == 0
