"""Composed jobs: feature sets, recommendation runs and the named jobs that
read a data folder and return one result table each."""
