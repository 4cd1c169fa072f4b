"""Column expressions that run entirely in the JVM and behave the same with ANSI mode on or off."""
