"""Writers: restartable tables, CSV logs, archives, databases and alert delivery."""
