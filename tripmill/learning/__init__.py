"""Models trained on trip data: tariffs, trip durations, tipping, demand, zone clusters and anomalies."""
