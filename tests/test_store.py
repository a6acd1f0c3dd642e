from datetime import date
from types import SimpleNamespace

import pytest
from tickloom.storage.workspace import CHECKPOINT_DIR_KEY, new_scratch_path


def make_monthly_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS rows(month, id, label)"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(stub_session, "anything")
