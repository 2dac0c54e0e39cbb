"""Length of stay prediction, clinic demand forecasting and capacity utilisation."""
