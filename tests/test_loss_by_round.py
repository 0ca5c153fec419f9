"""Tests that the loss after each boosting round matches MLlib's."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from formcast.learning.models import fit_trees
from formcast.learning.scoring import loss_by_round


def test_loss_by_round_matches_mllib(spark, sets):
    trees = fit_trees(sets.matrix(False), "gradient_boosting", maxIter=3)
    val_df = sets.vectors("val")
    mllib_df = val_df.select(
        col("winner").cast("double"), array_to_vector(col("features"))
    )
    # MLlib reports twice the loss, and its first entry is for the base score alone.
    _, *mllib_losses = trees.as_model(spark).evaluateEachIteration(
        mllib_df.toDF("label", "features")
    )
    assert loss_by_round(trees, val_df) == pytest.approx(
        [loss / 2 for loss in mllib_losses], rel=1e-12
    )
