"""Review analytics: functions from typed review DataFrames to result DataFrames."""
