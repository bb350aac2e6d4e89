"""The command log and the data derived from it: runs, statistics updates and remaining queues."""
