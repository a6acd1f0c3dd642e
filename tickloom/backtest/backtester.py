"""Chain the backtest steps over one set of market data tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickloom.backtest.market import select_contracts, with_option_prices
from tickloom.backtest.marks import with_excursions
from tickloom.backtest.schedule import (
    filter_index_bars,
    build_market_slots,
    schedule_runs,
    trade_date_bounds,
    with_volatility,
)
from tickloom.backtest.trades import enter_legs, exit_legs, settle
from tickloom.operators.bars import compute_opening_gaps, get_valid_bars
from tickloom.relational.joins import lookup_join
from tickloom.sources.periods import Source
from tickloom.storage.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Backtester:
    """Builds backtest runs from configurations. Skipped runs are kept in every result, with a ``reason``."""

    watchlist: DataFrame
    equity_bars: Source
    fo_bars: Source
    master: DataFrame

    def scheduled(self, configs: DataFrame, with_moves: bool = False) -> DataFrame:
        """Return runs with their start and end index levels, plus the volatility index levels if ``with_moves``."""
        configs, slots = self._with_slots(configs)
        slots = with_volatility(slots, self.equity_bars) if with_moves else slots
        return schedule_runs(configs, materialize(slots, "slots"))

    def entered(self, configs: DataFrame) -> DataFrame:
        """Return runs with their intraday prices and leg entries.

        Legs trade the nearest expiry unless ``configurations.with_expiry_types`` has assigned per-leg expiry types.
        """
        has_expiry_types = "expiry_types" in configs.columns
        if not has_expiry_types:
            configs = configs.withColumn(
                "expiry_types", lit(None).cast("array<string>")
            )
        configs, slots = self._with_slots(configs)
        plan = select_contracts(slots, self.master, has_expiry_types)
        return enter_legs(
            with_option_prices(schedule_runs(configs, plan.slots), plan, self.fo_bars)
        )

    def exited(self, configs: DataFrame) -> DataFrame:
        """Return entered runs with each leg's exit."""
        return exit_legs(self.entered(configs))

    def settled(self, configs: DataFrame) -> DataFrame:
        """Return runs with times and monetary amounts for their legs and totals, dropping the price arrays."""
        return settle(self.exited(configs))

    def settled_with_extremes(self, configs: DataFrame) -> DataFrame:
        """Return settled runs with their ``max_profit`` and ``max_loss``."""
        return settle(with_excursions(self.exited(configs)))

    def with_market_context(self, runs: DataFrame) -> DataFrame:
        """Add the index's opening gap and the volatility index move, or nulls where unavailable."""
        gaps = compute_opening_gaps(
            get_valid_bars(
                filter_index_bars(self.equity_bars, self.watchlist).drop("symbol")
            )
        )
        gaps = gaps.selectExpr(
            "name AS spot_name", "trade_date", "gap_points", "gap_pct", "breakout"
        )
        return lookup_join(
            with_volatility(runs, self.equity_bars),
            gaps,
            ["spot_name", "trade_date"],
            "left",
        )

    def _with_slots(self, configs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the configurations and return them with the time slots they trade."""
        materialized, date_bounds = materialize_with_metrics(
            configs, "configurations", *trade_date_bounds()
        )
        return materialized, build_market_slots(
            materialized, self.equity_bars, *date_bounds
        )
