"""The stored star schema and the jobs that create, load and maintain it."""
