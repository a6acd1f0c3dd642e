-- Each entered leg's bars through its exit.
WITH all_leg_bars AS {{leg_bars}}
SELECT * FROM {{bars_until_exit}}
