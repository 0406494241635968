from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from fathomark.llm import inputs


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return inputs.resolve_tokenizer_path(inputs.BYTE_BPE)


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    """Return a function that encodes a full text directly with `tokenizers` and appends EOS."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
