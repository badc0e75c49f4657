"""The reply cleaning jobs against what each reply must give, reply by reply."""

import pandas as pd
import pytest
from wattledger.plans import cleaning


def test_batch_summary_adds_up(spark, data_dir):
    for r in cleaning.summarise_batch_outcomes(spark, data_dir).collect():
        rejected = r.rejected_unwrap + r.rejected_invalid_json + r.rejected_not_object + r.rejected_missing_fields
        assert r.accepted + rejected == r.replies
        assert r.failed == (rejected > 0)
