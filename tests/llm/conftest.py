import re

import pytest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="session")
def words_of():
    """Words of a text, found one by one: the plain statement of what the operators hash."""
    return lambda text: WORD.findall((text or "").translate(LOWER))
