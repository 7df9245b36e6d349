-- The size of y with one decimal. The only true halves end in .25 or .75, and they round up.
printf('%.1f', abs(y) + if(abs(y) % 0.5 = 0.25, 0.05, 0))
