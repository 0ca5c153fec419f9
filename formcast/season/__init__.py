"""The current season: calendars, form, grids, standings, predictions and forecasts."""
