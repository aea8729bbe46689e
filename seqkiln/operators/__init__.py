"""``DataFrame -> DataFrame`` building blocks; column roles are parameters."""
