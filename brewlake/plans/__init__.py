"""Jobs a user runs: each reads the lake's input tables from a data folder
and returns (and, where the job publishes data, writes) a DataFrame."""
