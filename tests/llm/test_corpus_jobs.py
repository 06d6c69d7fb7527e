"""The corpus jobs against plain Python versions, on made-up odd rows and on a small data folder."""

import os
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ridelake.llm import byte_bpe, queries


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_token_folder_is_named_by_the_environment():
    assert byte_bpe.default_rank_file().startswith(os.environ["TOKENIZER_DIR"])
