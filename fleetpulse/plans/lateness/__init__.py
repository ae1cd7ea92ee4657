"""Analysis of message lateness and of the late data that the streaming job drops."""
