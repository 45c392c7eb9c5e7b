SELECT instrument FROM instruments WHERE tracked
