"""Structured Streaming jobs over arriving files of lap times, pit stops and
results. Progress and state live in a checkpoint folder, so a stopped job
restarted on the same checkpoint resumes where it stopped."""
