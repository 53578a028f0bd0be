"""Common given and family names of English, German, French, Spanish, Russian and Greek.

Names that are also frequent words, months or places are left out, since they
would be taken for names wherever they stand.
"""

GIVEN = """
Aaron Abigail Adam Alan Albert Alexander Alexandra Alfred Alice Alison Amanda Amelia Amy Andrea Andrew Angela Ann Anna Anne Anthony
Arthur Barbara Benjamin Betty Brenda Brian Carl Caroline Catherine Charles Chloe Christine Christopher Claire Cynthia
Daniel David Deborah Dennis Diana Donald Dorothy Douglas Edward Eleanor Elizabeth Ellen Emily Emma Eric Ethan Eva Evelyn Frances Gary
George Gerald Gregory Hannah Harold Harry Helen Henry Isabella Jacob James Janet Jason Jeffrey Jennifer Jeremy Jessica Joan
John Jonathan Joseph Joshua Joyce Judith Julia Julie Karen Katherine Kathleen Keith Kenneth Kevin Kimberly Larry Laura Lauren Lawrence
Linda Lisa Louise Lucy Margaret Maria Marie Martha Mary Matthew Megan Melissa Michael Michelle Mohamed Mohammed Nancy Natalie Nathan
Nicholas Nicole Noah Oliver Olivia Pamela Patricia Patrick Paul Peter Philip Rachel Ralph Raymond Rebecca Richard Robert Roger Ronald
Roy Russell Ruth Ryan Samantha Samuel Sandra Sarah Scott Sharon Sophia Sophie Stephanie Stephen Steven Susan Theresa Thomas
Timothy Tyler Vincent Walter William Zachary
Andreas Angelika Anja Annika Antje Astrid Bernd Birgit Björn Brigitte Christoph Claudia Dieter Dirk Elke Erika Florian Franz
Friedrich Fritz Gabriele Georg Gerhard Gisela Greta Günter Günther Hans Heike Heinrich Heinz Helga Helmut Hermann Holger Horst Ingrid
Jens Joachim Johann Johannes Jonas Jörg Jürgen Karin Karl Katharina Katja Katrin Klaus Kurt Lars Lena Leonie Lukas Manfred Markus
Martina Matthias Maximilian Monika Niklas Olaf Petra Rainer Ralf Renate Rolf Rüdiger Sabine Silke Stefan Stefanie Susanne Sven Tanja
Thorsten Tobias Torsten Udo Ulrich Ursula Ute Uwe Volker Werner Wilhelm Wolfgang
Adrien Alain Amélie Antoine Arnaud Aurélie Benoît Bernard Camille Céline Chantal Christophe Cécile Delphine Didier Dominique Élodie
Émilie Étienne Fabien François Françoise Frédéric Geneviève Gérard Guillaume Hélène Hugo Isabelle Jacqueline Jacques Jean Jérôme
Julien Laurent Léa Lucie Luc Marcel Mathieu Maxime Michel Mireille Monique Nathalie Nicolas Olivier Pascal Philippe Pierre Quentin Raphaël
Rémi René Sébastien Stéphane Sylvie Thierry Thibault Valérie Véronique Xavier Yves Zoé
Alejandro Alberto Alfonso Álvaro Ana Andrés Antonio Beatriz Carlos Carmen Catalina Cristina Diego Eduardo Elena Enrique Esteban
Felipe Fernando Francisca Francisco Gonzalo Guillermo Gustavo Ignacio Inés Isabel Javier Joaquín Jorge José Josefa Juan
Juana Julio Leticia Lorenzo Lucía Luis Luisa Manuel Manuela Marcos Mariana Marta María Mateo Miguel Mónica Natalia Óscar Pablo Paula Pedro
Rafael Ramón Raquel Raúl Ricardo Roberto Rodrigo Rubén Sergio Silvia Sofía Susana Teresa Tomás Valentina Verónica
Vicente Ximena Yolanda
Александр Александра Алексей Анастасия Андрей Анна Антон Борис Валентина Василий Виктор Виктория Владимир Галина Дарья Дмитрий Евгений
Екатерина Елена Елизавета Иван Игорь Ирина Константин Ксения Людмила Максим Мария Михаил Наталья Николай Оксана Олег Ольга Павел Пётр
Светлана Сергей Татьяна Юлия Юрий
Αλέξανδρος Αναστασία Ανδρέας Άννα Αντώνης Βασιλική Βασίλης Γεωργία Γιάννης Γιώργος Δημήτρης Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα
Κωνσταντίνα Κώστας Μαρία Μιχάλης Νίκος Παναγιώτης Σοφία Σπύρος Χρήστος
""".split()

FAMILY = """
Smith Johnson Williams Jones Davis Wilson Anderson Thompson Harris Robinson Lewis Clarke Wright Roberts Phillips Campbell Evans
Edwards Collins Stewart Morris Murphy Rogers Morgan Bennett Hughes Sullivan Russell Graham Wallace Patterson Simpson Nguyen Patel
O'Brien O'Connor O'Neill McDonald McCarthy
Müller Schmidt Meyer Meier Maier Schulz Schulze Hoffmann Schröder Neumann Hartmann Schmitt Schmitz Krause
Lehmann Herrmann Huber Möller 
Dubois Durand Lefebvre Moreau Girard Rousseau Fournier Mercier Dupont Lefèvre Gauthier Perrin Morin Lambert Leroy Roussel
García Rodríguez González Fernández López Martínez Sánchez Pérez Gómez Martín Jiménez Ruiz Hernández Díaz Muñoz Álvarez Romero
Gutiérrez Navarro Domínguez Vázquez Ramírez Suárez Ortega Garcia Rodriguez Gonzalez Fernandez Lopez Martinez Sanchez Perez Gomez
Иванов Иванова Смирнов Смирнова Кузнецов Кузнецова Попов Попова Васильев Васильева Петров Петрова Соколов Соколова Михайлов Михайлова
Новиков Новикова Фёдоров Фёдорова Морозов Морозова Волков Волкова
Παπαδόπουλος Παπαδοπούλου Παππάς Γεωργίου Δημητρίου Νικολαΐδης Παπανικολάου Ιωάννου Οικονόμου
""".split()

#: Offices that stand after a title where a name could.
OFFICES = """
President Speaker Chairman Chairwoman Chair Secretary Minister Ambassador Mayor Justice Professor Doctor Director
Präsident Präsidentin Ministerin Kanzler Kanzlerin Doktor Direktor Direktorin Bürgermeister Bürgermeisterin Vorsitzender Vorsitzende
Président Présidente Ministre Directeur Directrice Maire Professeur Docteur Presidente Presidenta Ministro Ministra Alcalde Alcaldesa Profesor Profesora
""".split()

#: Words with a capital letter that often follow a name without being one.
CAPITALISED = """
Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September October November
December Christmas Easter English French German Spanish Russian Greek Italian Chinese American British European London Paris Berlin Madrid
Rome Moscow Athens Brussels Washington
""".split()
