"""Random search over boosting hyperparameters, and release of the best model."""

import logging
import random
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.concurrency import side_by_side
from tillcast.functions.calendar import CALENDAR_INPUTS
from tillcast.models import metrics
from tillcast.models.boosting import BoostingSettings, TrainingSet
from tillcast.models.examples import SEED, calendar_examples, with_split
from tillcast.models.registry import ModelRegistry, Trial
from tillcast.models.training import predictions
from tillcast.sources.files import work_folder
from tillcast.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """Hyperparameter search space (inclusive ranges) and stopping criteria.

    With ``ignore_zero_sales``, trials are ranked by RMSPE on days with nonzero sales.
    Otherwise zero-sales days dominate the metric, as their errors are a million times larger.
    """

    experiment_id: str = "0000"
    learning_rates: tuple[float, float] = (0.01, 0.3)
    max_depths: tuple[int, int] = (3, 10)
    num_rounds: tuple[int, int] = (30, 100)
    goal_rmspe: float = 0.15
    max_trials: int = 2
    max_failed_trials: int = 1
    parallel_trials: int = 1
    ignore_zero_sales: bool = False
    seed: int = SEED

    def draw(self, trial_number: int) -> BoostingSettings:
        """Sample hyperparameters, seeded by trial number so a resumed search reproduces them."""
        rng = random.Random(self.seed + trial_number)
        return BoostingSettings(
            rng.uniform(*self.learning_rates),
            rng.randint(*self.max_depths),
            rng.randint(*self.num_rounds),
        )

    def is_over(self, trials: Sequence[Trial]) -> bool:
        return (
            len(trials) >= self.max_trials
            or sum(trial.failure is not None for trial in trials)
            >= self.max_failed_trials
            or any(
                trial.rmspe is not None and trial.rmspe <= self.goal_rmspe
                for trial in trials
            )
        )


def run_search(
    training_set: TrainingSet, experiment: Experiment, registry: ModelRegistry
) -> list[Trial]:
    """Run and record the trials not yet in the registry, then return all trials.

    Trials are fitted concurrently in batches of ``parallel_trials``, and the stopping criteria
    are checked after each batch. Every fitted trial is recorded.
    """
    trials = registry.trials(experiment.experiment_id)
    while not experiment.is_over(trials):
        batch_end = min(len(trials) + experiment.parallel_trials, experiment.max_trials)
        batch = {n: experiment.draw(n) for n in range(len(trials) + 1, batch_end + 1)}
        futures = side_by_side(
            registry.spark, [partial(training_set.fit, s) for s in batch.values()]
        )
        for (trial_number, settings), future in zip(batch.items(), futures):
            try:
                model = future.result()
                test_metrics = training_set.test_errors(
                    model, experiment.ignore_zero_sales
                )
                trial = Trial(trial_number, settings, **test_metrics._asdict())
            except Exception as error:
                log.exception("Trial %d with %s failed", trial_number, settings)
                model, trial = None, Trial(trial_number, settings, failure=repr(error))
            registry.record_trial(experiment.experiment_id, trial, model)
            trials.append(trial)
    return trials


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest RMSPE, breaking ties by lowest trial number."""
    scored_trials = [trial for trial in trials if trial.rmspe is not None]
    if not scored_trials:
        raise RuntimeError(
            f"No trial gave a result: {[trial.failure for trial in trials]}"
        )
    return min(scored_trials, key=lambda trial: (trial.rmspe, trial.number))


def search_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = Experiment(),
    work_dir: str | None = None,
) -> DataFrame:
    """Run a random search for the boosting hyperparameters with the lowest RMSPE.

    All trials share one train/test split. Each is recorded with its model on completion, so an
    interrupted search can resume. Returns one row per trial, including the mean baseline's MSE.
    """
    registry = ModelRegistry(
        spark, work_folder(spark, work_dir, "search_hyperparameters")
    )
    training_set = TrainingSet(
        with_split(calendar_examples(spark, data_dir)), CALENDAR_INPUTS
    )
    trials = run_search(training_set, experiment, registry)
    best = best_trial(trials)
    baseline = training_set.mean_baseline_mse()
    rows = [
        (
            t.number,
            *astuple(t.settings),
            training_set.examples,
            t.rmspe,
            t.mse,
            baseline,
            t == best,
        )
        for t in trials
    ]
    return create_small_dataframe(
        spark,
        rows,
        "trial int, learning_rate double, max_depth int, num_round int, examples bigint, "
        "rmspe double, mse double, baseline_mse double, best boolean",
    )


def retrain_best_model(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = Experiment(),
    work_dir: str | None = None,
) -> DataFrame:
    """Search, retrain with the best hyperparameters and release the model under the experiment id.

    Trials are recorded as they finish, so a restart skips straight to the final training run.
    The returned predictions come from the model after reloading it from the registry.
    """
    registry = ModelRegistry(spark, work_folder(spark, work_dir, "retrain_best_model"))
    examples = with_split(calendar_examples(spark, data_dir))
    training_set = TrainingSet(examples, CALENDAR_INPUTS)
    settings = best_trial(run_search(training_set, experiment, registry)).settings

    version = experiment.experiment_id
    model = training_set.fit(settings)
    rmspe = training_set.test_errors(model, experiment.ignore_zero_sales).rmspe
    metrics.print_rmspe(rmspe)
    registry.release(version, model, settings, rmspe)

    metadata = {"model_version": version, **asdict(settings)}
    return predictions(registry.load(version), examples).withColumns(
        {key: lit(value) for key, value in metadata.items()}
        | {"rmspe": metrics.constant(rmspe)}
    )
