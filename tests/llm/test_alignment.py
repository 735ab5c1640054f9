"""Matched tokens of two tokenizers against a plain count over whole texts."""

import collections

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fincairn.llm import alignment, bpe
from fincairn.llm.automaton import byte_letters

TEXTS = [
    "The quick brown fox, jumping over 12345 dogs!", "the  double   spaces\n  and\tlines \n ", "naïve café 日本語 🙂 <|endoftext|> <s> <0x0A>",
    None, "", " ", "\n", "aaaaaaaaaaaaaaaaaaaaaaaa" * 40, "a▁b", "the quick brown fox", "the quick brown fox", " leading", "x　 y\x85 z \xa0w",
    "-" * 500 + " " * 70 + "=" * 99, "word " * 3000, "don't you'll\r\n\r\n  we've",
]


def expected(texts):
    """The report by encoding whole texts and comparing every end."""
    a = Tokenizer.from_file(bpe.tokenizer_file())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=bpe.tokenizer_file("piece_bpe_32k.model"))
    letters = byte_letters()
    links, groups, sizes = [], [], []
    for text in texts:
        found, cut, tokens = collections.Counter(), [], (0, 0)
        if text:
            left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            if b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
                tokens, at, group = (len(left), len(right)), [0, 0], ([], [])
                while left or right:
                    side = 0 if at[0] <= at[1] else 1
                    token, data = (left, right)[side].pop(0)
                    at[side] += len(data)
                    group[side].append(token)
                    if at[0] == at[1]:
                        cut.append("|".join(",".join(map(str, g)) for g in group))
                        found.update((x, y) for x in group[0] for y in group[1])
                        group = ([], [])
        links.append(found)
        groups.append(";".join(cut))
        sizes.append((*tokens, len(cut)))
    counts = collections.Counter(pair for found in links for pair in found)
    most = collections.Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(*size, sum(found.values()), sum(n for pair, n in found.items() if counts[pair] == most[pair[0]]),
             sum(n * counts[pair] for pair, n in found.items()), text) for size, found, text in zip(sizes, links, groups)]


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_matched_tokens(spark, broadcast_pairs):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    files = bpe.tokenizer_file(), bpe.tokenizer_file("piece_bpe_32k.model")
    found = alignment.align_texts(docs, *files, broadcast_pairs=broadcast_pairs)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == expected(TEXTS)
    assert alignment.align_texts(docs.where("false"), *files, broadcast_pairs=broadcast_pairs).count() == 0
