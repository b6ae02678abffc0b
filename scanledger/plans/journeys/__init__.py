"""Patient journey analytics: event sequences, care episodes, exposure, return rates and follow-up."""
