import random
import string

import pytest

from tallyspark.llm.secrets import with_secret_spans

ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
}
#: Least share to be found, by length. Mixed case has a stricter level, for names' sake.
SHARES = {20: 0.93, 24: 0.97, 32: 0.98}
MIXED_SHARES = {20: 0.82, 24: 0.91, 32: 0.97}


def found(spark, runs):
    docs = spark.createDataFrame([(i, f"see {run} there") for i, run in enumerate(runs)], "doc_id long, text string")
    return {runs[r["doc_id"]] for r in with_secret_spans(docs).where("size(secret_spans) > 0").select("doc_id").collect()}


@pytest.mark.parametrize("kind", ALPHABETS)
def test_random_keys_are_found_at_any_length(spark, kind):
    # The keys are made up for this test.
    draw = random.Random(7)
    keys = {n: ["".join(draw.choices(ALPHABETS[kind], k=n)) for _ in range(500)] for n in SHARES}
    seen = found(spark, [key for some in keys.values() for key in some])
    shares = {n: sum(key in seen for key in some) / len(some) for n, some in keys.items()}
    least = MIXED_SHARES if kind == "mixed" else SHARES
    assert all(shares[n] >= least[n] for n in least), shares


def test_ordinary_names_and_paths_are_no_secrets(spark):
    names = ["internationalization", "user_profile_settings_2", "src/main/resources/log4j2", "quarterlyreportfinal2024",
             "site-packages/pandas/tests/series", "/usr/share/man/man3/regmatch_t", "data1data2data3data4data5",
             "2024-01-31-2024-02-29-a", "123e4567-e89b-12d3-a456-426614174000", "/usr/share/vim/vim90/compiler/perl",
             "MAXIMUMCONNECTIONS100", "cryptography_has_300_fips"]
    assert found(spark, names) == set()
