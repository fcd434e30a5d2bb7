import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fundtrail.llm import queries
from fundtrail.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return queries.load_default_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
