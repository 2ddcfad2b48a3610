import pyarrow as pa
import pytest
from tokenizers import Regex, normalizers, pre_tokenizers

from syncline.llm.tokenization import IdEncoder, Vocabulary

TEXTS = [
    "We sell ice cream in San Jose, and icecream.",
    "",
    "  été\tà  l'ice\ncream 12 <|endoftext|>x",
]


def add_a_phrase(tokenizer):
    tokenizer.add_tokens(["san jose"])


def add_a_word_part(tokenizer):
    tokenizer.add_tokens(["cecr"])


def join_a_phrase(tokenizer):
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Replace("ice cream", "gelato")]
    )


def keep_a_phrase_whole(tokenizer):
    split = pre_tokenizers.Split(Regex(r"ice cream|\S+"), "removed", invert=True)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, byte_level])


def split_at_white_space_only(tokenizer):
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()


@pytest.mark.parametrize(
    "alter, is_wordwise",
    [
        (lambda tokenizer: None, True),
        (add_a_word_part, True),
        (split_at_white_space_only, True),
        (add_a_phrase, False),
        (join_a_phrase, False),
        (keep_a_phrase_whole, False),
    ],
)
def test_fast_path_depends_on_config_and_ids_match_full_text_encoding(
    alter, is_wordwise
):
    tokenizer = Vocabulary.load("word_bpe_49k.json").tokenizer()
    alter(tokenizer)
    vocabulary = Vocabulary("altered.json", tokenizer.to_str().encode())
    encoder = IdEncoder(vocabulary)
    reference_tokenizer = vocabulary.tokenizer()
    ids, offsets = encoder.encode(pa.array(TEXTS))
    assert encoder.is_wordwise == is_wordwise
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS
    ]
