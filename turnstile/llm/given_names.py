"""Given names by script and gender, and the words that introduce a person.

Names that are mostly other words at the start of a sentence (May, Will, Grace, Hope) are left out.
"""

from __future__ import annotations

GIVEN = {
    ("latin", "female"): """Anna Maria Emma Laura Sarah Julia Sophie Claire Carmen Lucia Mary Linda Susan Karen Ingrid Elena
        Patricia Jennifer Elizabeth Barbara Jessica Nancy Lisa Margaret Betty Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda
        Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Christine
        Helen Debra Rachel Carolyn Janet Catherine Heather Diane Olivia Julie Joyce Victoria Ruth Virginia Lauren Kelly Christina Joan
        Evelyn Judith Andrea Hannah Megan Cheryl Jacqueline Martha Madison Teresa Gloria Sara Janice Ann Kathryn Abigail Sophia Frances
        Jean Alice Judy Isabella Denise Amber Doris Marilyn Danielle Beverly Charlotte Natalie Theresa Diana Brittany Kayla Alexis Lori
        Marie Jane Kate Lucy Ella Mia Amelia Isla Eleanor Harriet Fiona Siobhan Niamh Bridget Gillian Nora Zoe Chloe Molly Ellen Wendy
        Anne Petra Sabine Monika Ursula Renate Heike Claudia Birgit Katharina Johanna Lena Lea Leonie Greta Frieda Gisela Helga Ute
        Susanne Martina Anja Silke Nadine Franziska Hanna Clara Mathilde Isabelle Nathalie Sylvie Valérie Céline Aurélie Camille Manon
        Élodie Hélène Françoise Monique Brigitte Juliette Amélie Chantal Odile Lucía María Ana Isabel Pilar Rosa Dolores Cristina Marta
        Paula Raquel Beatriz Silvia Alicia Rocío Inés Sofía Valentina Gabriela Daniela Camila Mariana Alejandra Ximena Guadalupe
        Giulia Francesca Chiara Federica Alessandra Paola Elisa Giovanna Lucrezia Agnieszka Katarzyna Małgorzata Ewa Zofia Magdalena
        Joanna Hana Tereza Eva Zuzana Ilona Katalin Zsófia Astrid Sigrid Freja Maja Elin Linnea Aino Anneli Fatima Aisha Khadija Amina
        Layla Leila Maryam Zainab Noor Yasmin Samira Nadia Salma Hadija Ayşe Elif Zeynep Emine Priya Anjali Deepika Kavita Lakshmi Sunita
        Pooja Neha Meera Divya Aishwarya Yuki Sakura Haruka Yoko Keiko Mei Xiuying Jing Li-Na Ji-Woo Min-Ji Linh Thuy Siti Dewi Olga
        Natalia Irina Tatiana Svetlana Ekaterina Anastasia Oksana Ngozi Chiamaka Amara Wanjiru Akosua Thandiwe Rivka Miriam Esther Leah""".split(),
    ("latin", "male"): """John James Robert Michael David Thomas Peter Hans Pierre Louis Carlos Pablo Jorge Lukas Martin Daniel
        William Richard Joseph Charles Christopher Matthew Anthony Mark Donald Steven Andrew Paul Joshua Kenneth Kevin Brian George
        Timothy Ronald Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel
        Gregory Alexander Patrick Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy
        Walter Christian Keith Roger Terry Harry Ralph Sean Jesse Roy Eugene Alan Albert Arthur Bruce Carl Lawrence Dylan Gabriel Joe
        Logan Juan Philip Phillip Russell Vincent Bobby Johnny Bradley Oliver Liam Oscar Leo Theodore Frederick Hugh Ian Graham Nigel
        Simon Stuart Colin Duncan Ewan Callum Rory Declan Cormac Tom Tim Jim Mike Dave Steve Chris Matt Ben Sam Dan Alex Max Felix
        Klaus Jürgen Wolfgang Günter Dieter Horst Heinz Werner Manfred Uwe Bernd Stefan Andreas Matthias Sebastian Florian Tobias Jonas
        Finn Moritz Friedrich Heinrich Karl Otto Ludwig Johannes Jan Jens Lars Sven Björn Jean-Luc Jean-Pierre François Philippe Michel
        Jacques Alain Bernard Christophe Nicolas Julien Antoine Mathieu Guillaume Étienne Rémi Olivier Thierry Hugo Lucas Théo Luis José
        Antonio Francisco Manuel Javier Miguel Ángel Alejandro Fernando Sergio Diego Rafael Raúl Andrés Álvaro Enrique Ignacio Ramón
        Eduardo Ricardo Roberto Joaquín Emilio Giuseppe Giovanni Marco Luca Alessandro Matteo Lorenzo Paolo Francesco Stefano Enzo Piotr
        Krzysztof Andrzej Tomasz Paweł Jakub Marek Jiří Petr Pavel Václav László István Zoltán Gábor Erik Anders Magnus Nils Mikko Juha
        Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Hussein Ibrahim Yusuf Khalid Mustafa Abdullah Karim Tariq Bilal Mehmet Emre Murat
        Raj Rahul Amit Sanjay Vijay Arjun Rohan Anil Suresh Ravi Krishna Vikram Hiroshi Takashi Kenji Haruto Satoshi Wei Jun Ming Min-Jun
        Ji-Hoon Nguyen Minh Budi Agus Ivan Dmitri Dmitry Sergei Sergey Alexei Alexey Vladimir Boris Igor Oleg Nikolai Mikhail Chinedu
        Emeka Kwame Kofi Juma Sipho Moshe Avi Yitzhak Isaac Abraham Elijah""".split(),
    ("cyrillic", "female"): """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Людмила Галина Дарья
        Марина Ксения Виктория Валентина Нина Александра Полина Алина Вероника Лариса Оксана Тамара Софья София Елизавета Евгения Алла
        Инна Маргарита Лидия Зинаида Раиса Диана Кристина Яна Олеся Варвара Надежда Жанна Антонина Арина Милица Јелена Оксанна Соломія""".split(),
    ("cyrillic", "male"): """Иван Дмитрий Сергей Алексей Андрей Михаил Николай Павел Александр Владимир Евгений Максим Игорь Олег
        Юрий Виктор Константин Денис Роман Антон Артём Артем Илья Кирилл Никита Егор Виталий Вадим Валерий Анатолий Борис Григорий
        Станислав Вячеслав Леонид Руслан Тимур Фёдор Федор Пётр Петр Василий Геннадий Глеб Степан Даниил Матвей Георгий Тарас Богдан""".split(),
    ("greek", "female"): """Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Κωνσταντίνα Παρασκευή Άννα Ιωάννα Ειρήνη
        Ευαγγελία Αναστασία Χριστίνα Κατερίνα Αθηνά Θεοδώρα Ευγενία""".split(),
    ("greek", "male"): """Γεώργιος Γιώργος Ιωάννης Γιάννης Κωνσταντίνος Κώστας Δημήτριος Δημήτρης Νικόλαος Νίκος Παναγιώτης Βασίλειος
        Βασίλης Χρήστος Αθανάσιος Μιχαήλ Ευάγγελος Σπυρίδων Αντώνιος Αναστάσιος Θεόδωρος Ανδρέας""".split(),
    ("arabic", "female"): "فاطمة عائشة مريم خديجة زينب ليلى سارة نور هدى سميرة نادية سلمى ياسمين رانيا أمينة منى سعاد هند لينا دينا".split(),
    ("arabic", "male"): "محمد أحمد علي عمر حسن حسين إبراهيم يوسف خالد مصطفى عبدالله كريم طارق محمود سعيد سامي فيصل ماجد بلال ياسر".split(),
}
TITLES = """Mr Mrs Ms Miss Mister Sir Madam Dr Prof Professor Doctor Herr Frau Monsieur Madame Mademoiselle Mme Mlle Señor Señora Señorita
    Sr Sra Srta Doña Signor Signora господин Господин госпожа Госпожа г-н г-жа Κύριος κύριος Κυρία κυρία السيد السيدة الدكتور الدكتورة""".split()
#: Small words inside a full name.
PARTICLES = "van von de der den del della di da dos la le bin ibn ter zu".split()
#: What comes right before a name (first letters are left out, as they may be capitals): in a sentence, at the start of a letter, and on the line above a signature.
INTRODUCTIONS = ["y name is", "y name's", "ein Name ist", "ch heiße", "'appelle", "on nom est", "e llamo", "i nombre es", "еня зовут", "ε λένε", "اسمي"]
SALUTATIONS = "dear hello hi liebe lieber cher chère querido querida estimado estimada уважаемый уважаемая дорогой дорогая αγαπητέ αγαπητή عزيزي عزيزتي".split()
SIGNATURES = ["regards", "sincerely", "best wishes", "yours truly", "yours faithfully", "mit freundlichen grüßen", "viele grüße", "cordialement", "saludos",
              "atentamente", "с уважением", "με εκτίμηση", "مع التحية"]
#: Words after a salutation that name nobody.
NOBODY = "All Team Everyone Everybody World There Sir Sirs Madam Customer Customers Friend Friends Colleague Colleagues Editor Reader Readers God Lord".split()
#: Chinese surnames, and the titles that follow a name.
CHINESE_SURNAMES = "王李张刘陈杨赵黄周吴徐孙胡朱高林何郭马罗梁宋郑谢韩唐冯于董萧程曹袁邓许傅沈曾彭吕苏卢蒋蔡贾丁魏薛叶阎余潘杜戴夏钟汪田任姜范方石姚谭廖邹熊金陆郝孔白崔康毛邱秦江史顾侯邵孟龙万段雷钱汤尹黎易常武乔贺赖龚文"
CHINESE_TITLES = ["先生", "女士", "小姐", "教授", "医生"]

#: Words that make a place or an institution of the name before them.
PLACES = frozenset("""
Airport Arena Avenue Bay Beach Boulevard Bridge Castle Cathedral Centre Center Church City Close College County Court Drive Falls Garden
Gardens Gate Harbor Harbour Hall Heights Hill Hills Hospital Hotel House Island Islands Lake Lane Library Market Museum Park Peak Place Plaza
Point River Road School Square Stadium Station Street Terrace Theatre Theater Tower University Valley Village Way
""".split())
